"""Learning from clerks' decisions whether a list member and a stored record are one person.

A pair is described by a few yes-or-no agreements. Any number of decisions thus comes down to
counts for a few hundred patterns, on which a logistic regression is fitted. No weight may be
negative: agreeing on more never makes a match less likely, which ``roster_links`` relies on.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    get,
    greatest,
    left,
    levenshtein,
    lit,
    lower,
    pmod,
    struct,
    substring_index,
    when,
    xxhash64,
)

from rollcall.functions.columns import ColumnOrName
from rollcall.functions.people import address, maiden_name, phone_digits
from rollcall.functions.text import nullify_placeholders, strip
from rollcall.operators.frames import create_small_df
from rollcall.sources.scratch import materialize
from rollcall.sources.warehouse import Transaction, WarehouseVersion

MATCH_FEATURES = ("mailbox", "phone", "stem", "last", "former", "swapped", "spelling")
# The parts of a member's profile that a stored record may have as its first and last name.
NAME_FORMS = (("first", "last"), ("first", "former"), ("last", "first"))

# Short forms of a first name mostly keep this many of its letters.
_STEM_LENGTH = 3
_NUM_FOLDS = 3
_REG_PARAM = 0.001
# Scores are cut to a precision that the order of floating-point sums cannot affect.
_SCORE_DECIMALS = 6
_MODEL_FOLDER_KEY = "match_model.folder"


def build_profile(
    email: ColumnOrName,
    first: ColumnOrName,
    former: ColumnOrName,
    last: ColumnOrName,
    phone: ColumnOrName,
) -> Column:
    """A person's values as the model compares them, with null for whatever is blank.

    The ``mailbox`` is an email without its domain, and the phone loses its extension.
    """

    def tidy(text: ColumnOrName) -> Column:
        return nullify_placeholders(lower(strip(text)), "")

    return struct(
        tidy(substring_index(address(email), "@", 1)).alias("mailbox"),
        phone_digits(substring_index(phone, "x", 1)).alias("phone"),
        tidy(first).alias("first"),
        tidy(former).alias("former"),
        tidy(last).alias("last"),
    )


def stem(name: Column) -> Column:
    return left(name, lit(_STEM_LENGTH))


def spelled(first: Column, last: Column) -> Column:
    """A whole name; null unless it has both parts."""
    return concat(first, lit(" "), last)


def score_pairs(model: LogisticRegressionModel, pairs: DataFrame) -> DataFrame:
    """Add ``score``: the probability that the profiles ``member`` and ``record`` are one person."""
    described = pairs.withColumn("pattern", _build_feature_vector())
    return described.withColumn("score", _predict_probability(model)).drop("pattern")


def train(reviews: DataFrame) -> LogisticRegressionModel:
    """A model of all decided reviews. Its coefficients are in the order of ``AGREEMENTS``."""
    return _fit(_count_patterns(_add_features_and_folds(reviews)))


def train_and_score(reviews: DataFrame) -> tuple[LogisticRegressionModel, DataFrame]:
    """The model that ``train`` gives, and a ``score`` and 0-or-1 ``predicted`` for every review.

    A decided review is scored by a model trained without its fold, so its score is an honest
    measure of quality. Folds go by content, which keeps a pair reviewed twice in one of them.
    """
    described = materialize(_add_features_and_folds(reviews))
    counts = _count_patterns(described)
    folds = [*range(_NUM_FOLDS), None]
    training = [counts.where(~col("fold").eqNullSafe(fold)) for fold in folds]
    with ThreadPoolExecutor(len(folds)) as pool:
        models = list(
            pool.map(inheritable_thread_target(reviews.sparkSession)(_fit), training)
        )
    by_fold = [
        when(col("fold").eqNullSafe(f), _predict_probability(m))
        for f, m in zip(folds, models)
    ]
    scored = described.select(
        "review_id", "same_person", coalesce(*by_fold).alias("score")
    )
    return models[-1], scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def save(draft: Transaction, model: LogisticRegressionModel) -> None:
    """Store a model in a warehouse, in place of the one that was there."""
    draft.marks[_MODEL_FOLDER_KEY] = f"{draft.new_folder()}/model"
    model.save(draft.marks[_MODEL_FOLDER_KEY])


def load(release: WarehouseVersion) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(release.marks[_MODEL_FOLDER_KEY])


def _build_feature_vector() -> Column:
    member, record = col("member"), col("record")
    stored_name = spelled(record["first"], record["last"])
    distances = [
        levenshtein(spelled(member[first], member[last]), stored_name, 2)
        for first, last in NAME_FORMS
    ]
    stored_stem = stem(record["first"])
    tests = {
        "mailbox": member["mailbox"] == record["mailbox"],
        "phone": member["phone"] == record["phone"],
        "stem": stem(member["first"]) == stored_stem,
        "last": member["last"] == record["last"],
        "former": member["former"] == record["last"],
        "swapped": (stem(member["last"]) == stored_stem)
        & (member["first"] == record["last"]),
        "spelling": greatest(*distances) >= 0,
    }
    return array(
        *[tests[name].eqNullSafe(True).cast("double") for name in MATCH_FEATURES]
    )


def _add_features_and_folds(reviews: DataFrame) -> DataFrame:
    """Each review with its ``pattern``, and with a ``fold`` if it has been decided."""
    former = maiden_name("c_display_name")
    member = build_profile("c_email", "c_first_name", former, "c_last_name", "c_phone")
    record = build_profile(
        "r_email", "r_first_name", "r_maiden_name", "r_last_name", "r_phone"
    )
    fold = when(
        col("same_person").isin(0, 1), pmod(xxhash64("member", "record"), _NUM_FOLDS)
    )
    pairs = reviews.withColumns({"member": member, "record": record})
    return pairs.select(
        "review_id",
        "same_person",
        _build_feature_vector().alias("pattern"),
        fold.alias("fold"),
    )


def _count_patterns(described: DataFrame) -> DataFrame:
    decided = described.where(col("fold").isNotNull())
    return materialize(decided.groupBy("fold", "pattern", "same_person").count())


def _fit(counts: DataFrame) -> LogisticRegressionModel:
    """Two imagined decisions, on a pair that agrees in all and in nothing, serve as the prior."""
    size = len(MATCH_FEATURES)
    extremes = [([float(label)] * size, label, 1) for label in (0, 1)]
    prior = create_small_df(
        counts.sparkSession,
        extremes,
        "pattern array<double>, same_person int, count bigint",
    )
    # The few hundred rows are summed in one fixed order, so the same input gives the same model.
    examples = counts.drop("fold").unionByName(prior).coalesce(1)
    examples = examples.sortWithinPartitions(prior.columns)
    regression = LogisticRegression(
        labelCol="same_person",
        weightCol="count",
        regParam=_REG_PARAM,
        standardization=False,
        tol=1e-4,
        lowerBoundsOnCoefficients=Matrices.dense(1, size, [0.0] * size),
    )
    return regression.fit(examples.withColumn("features", array_to_vector("pattern")))


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """The model as an expression over ``pattern``, so that scoring runs in generated code."""
    weights = model.coefficients.toArray().tolist()
    terms = [get("pattern", index) * weight for index, weight in enumerate(weights)]
    return F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), _SCORE_DECIMALS)

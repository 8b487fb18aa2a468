"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """
    row size start count kept node digest key doc payload spans ids length shard slot draw bag
    words quality group weight _block a.b
""".split()

_SYLLABLES = "ba ke li mo nu ra se ti vo zu tha en ing or st".split()
_FUNCTION_WORDS = "the of and to a in is that".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, num_words=120):
    """Generate sentences of synthetic words. Different seeds share almost no phrases."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, num_words + 1):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word
        parts.append(
            word
            + (".\n" if position % 30 == 0 else ". " if position % 10 == 0 else " ")
        )
    return "".join(parts).strip()


def make_near_duplicate(text, seed, num_changes):
    """Return a copy of ``text`` with ``num_changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows with nulls, empty, blank and long texts, special characters, ties and duplicates."""
    return [
        (900, None, "en", "web"),
        (901, "", None, "web"),
        (902, " \t\n\x0b\x0c\r", "en", None),
        (None, prose("unnamed"), "en", "web"),
        (None, None, None, None),
        (903, prose("twice"), "en", "books"),
        (903, prose("twice"), "en", "books"),
        (903, prose("same id"), "en", "books"),
        (904, prose("long", 30_000), "en", None),
        (905, "naïve\xa0café 日本語 🙂 x\x00y <|endoftext|> <s> ǅ", "fr", "Émile"),
        (-(2**63), "one", "en", ""),
    ]


def documents(spark, rows, clashing=False):
    """Build a DataFrame from ``(doc_id, text, lang, source)`` rows; the last two are optional."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CLASHING_COLUMNS if clashing else ():
        table = table.append_column(
            name, pa.array([f"own {name}"] * len(table), pa.string())
        )
    return spark.createDataFrame(table)


def records(df):
    return df.toArrow().to_pylist()


def assert_preserves_clashing_columns(result_df, docs_df):
    assert result_df.columns == docs_df.columns
    assert all(
        row[name] == f"own {name}"
        for row in records(result_df)
        for name in CLASHING_COLUMNS
    )

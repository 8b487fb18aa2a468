"""Brute-force reference implementation of the sync rules, in plain Python over lists of dicts."""

GROUP_PRIORITIES = {"strategic": 0, "CostAssurance": 1}
MANAGED_TEAMS = {"cda", "dart", "dart/carp", "audit", "pfa", "carp", "cat"}


def fold(text):
    return None if text is None else text.rstrip(" ").lower()


def same(left, right):
    return left is not None and fold(left) == fold(right)


def joined(first_name, last_name):
    return f"{first_name or ''} {last_name or ''}"


def nulls_first(*values):
    return [(value is not None, value) for value in values]


def flatten_members(pages):
    return [
        page | member for page in pages for member in page["members"] or [] if member
    ]


def build_contacts(members, keep_nulls=False):
    def normalize(value, transform):
        return None if value is None and keep_nulls else transform(str(value))

    contacts = []
    for member in members:
        if member["entry_type"] == "EX" and member["entry_name"] in GROUP_PRIORITIES:
            words = (member["display_name"] or "").split(" ")
            maiden_name = (
                "".join(c for c in words[1] if c not in "()")
                if len(words) == 3
                else None
            )
            contacts.append(
                {
                    "table_type": GROUP_PRIORITIES[member["entry_name"]],
                    "email": normalize(member["email"], str.upper),
                    "first_name": member["first_name"],
                    "maiden_name": maiden_name,
                    "last_name": member["last_name"],
                    "phone": normalize(
                        member["phone"], lambda text: text.replace("-", "").strip()
                    ),
                }
            )
    return contacts


def group_by_snapshot_date(snapshots):
    dates = sorted({row["snapshot_date"] for row in snapshots})
    return [
        [row for row in snapshots if row["snapshot_date"] == date] for date in dates
    ]


def matches_full_name(contact, row, surname_field):
    same_first_name = same(contact["first_name"], row["first_name"])
    return same_first_name and same(contact[surname_field], row["last_name"])


def matches_roster_row(contact, row):
    by_name = contact["table_type"] == 0 and matches_full_name(
        contact, row, "last_name"
    )
    by_email = same(contact["email"], row["email"])
    return by_name or by_email or matches_full_name(contact, row, "maiden_name")


def newcomers(roster, contacts):
    roster_contacts = [contact for contact in contacts if contact["table_type"] == 0]
    return [
        contact
        for contact in roster_contacts
        if not any(matches_roster_row(contact, row) for row in roster)
    ]


def sync_roster(roster, contacts, employees):
    if not contacts:
        return roster
    columns = (
        "active email first_name maiden_name last_name phone employee_id notes".split()
    )
    unmatched = newcomers(roster, contacts)
    new_rows = [
        {name: contact.get(name) for name in columns} | {"active": 1}
        for contact in unmatched
    ]
    rows = [dict(row) for row in roster + new_rows]
    for row in rows:
        surname = row["last_name"] if row["maiden_name"] is None else row["maiden_name"]
        lookup_name = joined(row["first_name"], surname)
        employee_ids = {
            e["employee_id"] for e in employees if same(e["name"], lookup_name)
        }
        if employee_ids:
            row["employee_id"] = min(employee_ids - {None}, default=None)
        name_changes = [
            (c["last_name"], c["maiden_name"])
            for c in contacts
            if c["table_type"] == 0 and matches_full_name(c, row, "maiden_name")
        ]
        if name_changes and row["active"] == 1:
            row["last_name"], row["maiden_name"] = min(
                name_changes, key=lambda pair: nulls_first(*pair)
            )
        if row["active"] in (0, 1):
            row["active"] = int(any(matches_roster_row(c, row) for c in contacts))
    return rows


def sync_team_strictly(team, contacts):
    distinct_contacts = {
        tuple(c.values()): c for c in contacts if c["table_type"] == 1
    }.values()
    valid_contacts = [
        c
        for c in distinct_contacts
        if (c["email"], c["first_name"], c["last_name"]) != (None,) * 3
    ]
    if not valid_contacts:
        return team

    def matches(contact, row):
        surnames = [contact["last_name"], *filter(None, [contact["maiden_name"]])]
        by_name = any(
            same(row["full_name"], joined(contact["first_name"], s)) for s in surnames
        )
        return by_name or same(row["email"], contact["email"])

    def should_deactivate(row):
        is_managed = (
            fold(row["status"]) == "active" and fold(row["team"]) in MANAGED_TEAMS
        )
        return is_managed and not any(matches(c, row) for c in valid_contacts)

    new_members = []
    for contact in valid_contacts:
        if not any(matches(contact, row) for row in team):
            first, last = contact["first_name"] or "", contact["last_name"] or ""
            initials_taken = any(
                same(row["initials"], first[:1] + last[:1]) for row in team
            )
            initials = first[:1] + last[: 1 + initials_taken]
            new_members.append(
                (contact["email"], joined(first, last), contact["phone"], initials)
            )
    rows = [
        row | {"status": "InActive"} if should_deactivate(row) else row for row in team
    ]
    columns = "member_id team position full_name initials status phone email".split()
    for email, name, phone, initials in sorted(
        new_members, key=lambda values: nulls_first(*values)
    ):
        member_id = max((row["member_id"] for row in rows), default=0) + 1
        values = (member_id, "CAT", "Member", name, initials, "Active", phone, email)
        rows.append(dict(zip(columns, values)))
    return rows


def edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        current = [row]
        for column, b in enumerate(right, 1):
            substitution_cost = previous[column - 1] + (a != b)
            current.append(
                min(previous[column] + 1, current[-1] + 1, substitution_cost)
            )
        previous = current
    return previous[-1]


def jaccard(left, right):
    return len(left & right) / len(left | right) if left and right else 0


def trigrams(text):
    return {text[start : start + 3] for start in range(len(text) - 2)}

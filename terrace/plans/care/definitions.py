"""Code lists and collection dates for the children-in-care return."""

from datetime import date
from math import inf

COLLECTION_YEAR = 2014

# Row index columns left over from exports. They carry no information about a child.
INDEX_COLUMNS = ("index", "row_index")

# Columns that hold day/month/year date strings, across all tables in the return.
DATE_COLUMNS = (
    "dob",
    "date_int",
    "date_match",
    "decom",
    "dec",
    "mc_dob",
    "mis_start",
    "mis_end",
    "date_placed",
    "date_placed_ceased",
    "date_perm",
    "review",
    "duc",
    "date_ceased",
)

# Maps each ethnic group in the return to its codes.
ETHNIC_GROUPS = {
    "White": ("WBRI", "WIRI", "WIRT", "WROM", "WOTH"),
    "Mixed": ("MWBC", "MWBA", "MWAS", "MOTH"),
    "Asian": ("AIND", "APKN", "ABAN", "AOTH"),
    "Black": ("BCRB", "BAFR", "BOTH"),
    "Chinese": ("CHNE",),
    "Other": ("OOTH",),
    "Refused": ("REFU",),
    "Not Obtained": ("NOBT",),
}
ETHNICITY = {code: group for group, codes in ETHNIC_GROUPS.items() for code in codes}
NOT_STATED = (*ETHNIC_GROUPS["Refused"], *ETHNIC_GROUPS["Not Obtained"])

# Published age bands as (exclusive upper bound, label). Band d excludes age 16, despite its label.
AGE_BANDS = (
    (1, "a) Under 1 year"),
    (5, "b) 1 to 4 years"),
    (10, "c) 5 to 9 years"),
    (16, "d) 10 to 16 years"),
    (inf, "e) 16 years and over"),
)
AGE_UNKNOWN = "f) Age error"

# The expected unique key of each table.
KEYS = {
    "care_header": ["child"],
    "care_episodes": ["child", "decom"],
    "care_missing": ["child", "mis_start"],
}


def get_collection_end(year: int) -> date:
    """Return the last day of a collection year, the reference date for calculating ages."""
    return date(year, 3, 31)


COLLECTION_END = get_collection_end(COLLECTION_YEAR)

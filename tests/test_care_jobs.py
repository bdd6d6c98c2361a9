"""Test strict cleaning, collection year handling, and reading a care return from an embedded database."""

import pytest

from terrace.errors import DataQualityError
from terrace.plans.care import queries
from terrace.plans.care.cleaning import clean_case_table
from terrace.plans.care.measures import case_measures
from terrace.sources.inputs import read_input
from tests.building import make_df, write_input_tables
from tests.comparison import row_multiset, rows

# All child records are synthetic test data.
CARE_RETURN_TABLES = {
    "header": (
        "index bigint, CHILD string, DOB string, ETHNIC string",
        [(0, "a", "31/3/1999", "WBRI")],
    ),
    "episodes": (
        "index bigint, CHILD string, DECOM string, PLACE string",
        [(index, "a", "1/2/2014", "U6") for index in (None, -5, 1, 2, 2, 2**40)],
    ),
    "missing": (
        "CHILD string, MIS_START string, MIS_END string",
        [("a", "7/3/2014", "10/3/2014"), ("a ", "", None)],
    ),
}


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory):
    db_dir = tmp_path_factory.mktemp("database")
    spark._jvm.System.setProperty("derby.stream.error.file", str(db_dir / "derby.log"))
    for table_name, (schema, records) in CARE_RETURN_TABLES.items():
        make_df(spark, schema, records).coalesce(1).write.jdbc(
            f"jdbc:derby:{db_dir}/return;create=true", table_name
        )
    return f"jdbc:derby:{db_dir}/return"


@pytest.mark.parametrize(
    ("job", "fault"),
    [
        (queries.care_clean_header, "unknown_code in column ethnic"),
        (queries.care_clean_episodes, "bad_date in column date_ceased"),
    ],
)
def test_validation_errors_are_logged_by_default_and_raised_in_strict_mode(
    spark, odd_dir, caplog, job, fault
):
    job(spark, odd_dir)
    assert fault in caplog.text
    with pytest.raises(DataQualityError, match=fault):
        job(spark, odd_dir, strict=True)


def test_overlapping_episodes_merge_into_one_care_period(spark, tmp_path):
    episodes = [
        ("a", "1/4/2009", "1/1/2011"),
        ("a", "2/4/2009", "3/4/2009"),
        *[("a", "1/1/2011", "31/3/2011")] * 2,
        ("a", "1/4/2011", None),
        ("a", "5/5/2011", "6/5/2011"),
        ("b", "31/3/2013", "1/4/2013"),
        ("c", "2/1/2008", "1/1/2008"),
    ]
    data_dir = write_input_tables(
        tmp_path,
        care_episodes=[
            (n, child_id, "X", *dates) for n, (child_id, *dates) in enumerate(episodes)
        ],
    )
    census_df = queries.care_year_end_census(
        spark, data_dir, collection_year=2015
    ).drop("authority")
    assert rows(census_df) == row_multiset(
        (2010, 1, 0, 1),
        (2011, 0, 1, 0),
        (2012, 1, 0, 1),
        (2013, 1, 0, 2),
        (2014, 0, 1, 1),
        (2015, 0, 0, 1),
    )


def test_case_measures_scans_episodes_twice_and_other_tables_once(
    spark, odd_dir, capsys
):
    tables = [
        clean_case_table(read_input(spark, odd_dir, f"care_{name}"))
        for name in CARE_RETURN_TABLES
    ]
    case_measures(*tables).explain()
    assert capsys.readouterr().out.count("FileScan") == 4

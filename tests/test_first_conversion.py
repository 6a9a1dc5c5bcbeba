from entrylens.operators.first_conversion import filter_through_first_conversion
from tests.builders import DAY
from tests.checking import rows_of

SCHEMA = "visitor string, start_time long, session_key string, is_converted boolean, event_date date"


def test_truncates_path_at_first_conversion_and_breaks_ties_by_session_key(spark):
    sessions = [
        ("buyer", 1, "d", False),
        ("buyer", 2, "a", False),
        ("buyer", 2, "b", True),
        ("buyer", 2, "c", True),
        ("buyer", 3, "e", False),
        ("at once", 5, "f", True),
        ("browser", 5, "g", False),
        *(("crawler", 5, key, False) for key in "hij"),
    ]
    sessions_df = spark.createDataFrame(
        [(*session, DAY) for session in sessions], SCHEMA
    )
    paths_df = filter_through_first_conversion(
        sessions_df, "visitor", max_ordinary_sessions=2
    )
    assert rows_of(paths_df, "session_key", "converts", "is_heavy") == [
        *((key, True, True) for key in "abd"),
        ("f", True, False),
        ("g", False, False),
        *((key, False, True) for key in "hij"),
    ]

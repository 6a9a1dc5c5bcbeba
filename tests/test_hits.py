import pytest
from pyspark.errors import SparkRuntimeException

from entrylens import ParameterKeys, Settings, flatten
from tests.builders import entry, flat, create_df, hit
from tests.checking import rows_of

FLAGS = ["in_scope", "is_tracking", "is_logged", "is_progress", "is_converting"]


def hit_with_params(*entries, **kwargs):
    return hit(columns={"event_params": list(entries)}, **kwargs)


def test_session_key_requires_visitor_and_integer_in_first_session_id_entry(spark):
    hits = [
        hit(at=0, session=7),
        hit(at=1, visitor=None),
        hit(at=2, session=None),
        hit(at=3, session="7"),
        hit_with_params(entry("ga_session_id", 2), entry("ga_session_id", 9), at=4),
        hit_with_params(entry("ga_session_id", None), entry("ga_session_id", 9), at=5),
    ]
    session_keys = [
        key for _, key in rows_of(flat(spark, hits), "event_timestamp", "session_key")
    ]
    assert session_keys == ["v-7", None, None, None, "v-2", None]


def test_duplicate_parameter_resolves_to_max_string_by_code_point(spark):
    values = ["a", "😀", None, "￮", 5]
    hits_df = flat(
        spark, [hit_with_params(None, *(entry("type_page", value) for value in values))]
    )
    assert rows_of(hits_df, "type_page") == [("😀",)]


def test_null_and_empty_parameter_arrays_yield_nulls_and_false_flags(spark):
    hits = [
        hit("purchase", columns={"event_params": params, "user_properties": params})
        for params in (None, [], [None])
    ]
    assert (
        rows_of(flat(spark, hits), "session_key", "page", "user_logged", *FLAGS)
        == [(None,) * 3 + (False,) * 5] * 3
    )


def test_flatten_supports_custom_site_settings(spark):
    settings = Settings.from_mapping(
        {
            "keys": {
                "session_id": "sid",
                "univers_affichage": "line",
                "user_logged": "member",
            },
            "universes": ["books"],
            "progress_markers": ["b_sket"],
            "purchase_event": "order",
            "logged_value": "yes",
        }
    )
    order_hit = hit("order", sid=3, line="books", type_page="basket", transaction="T")
    order_hit["user_properties"] = [entry("member", "yes")]
    assert settings.keys == ParameterKeys(
        session_id="sid", univers_affichage="line", user_logged="member"
    )
    assert rows_of(flat(spark, [order_hit], settings), "session_key", *FLAGS) == [
        ("v-3", True, False, True, False, True)
    ]


@pytest.mark.parametrize(
    "values",
    [{"universe": ["a"]}, {"universes": "internet"}, {"keys": {"session": "s"}}],
)
def test_settings_reject_unknown_keys_and_invalid_types(values):
    with pytest.raises(TypeError):
        Settings.from_mapping(values)


@pytest.mark.parametrize(
    ("fault", "columns"),
    [
        ("bad_date", {"event_date": "20240431"}),
        ("repeated_session_id", {"event_params": [entry("ga_session_id", 1)] * 2}),
        (
            "repeated_login",
            {
                "user_properties": [
                    entry("user_logged", "oui"),
                    entry("user_logged", None),
                ]
            },
        ),
    ],
)
def test_strict_mode_raises_with_reason_regardless_of_selected_columns(
    spark, fault, columns
):
    strict_settings = Settings(strict=True)
    raw_df = create_df(spark, [hit(), hit(columns=columns)])
    assert flatten(raw_df).count() == 2
    assert flatten(create_df(spark, [hit()]), strict_settings).count() == 1
    with pytest.raises(SparkRuntimeException, match=fault):
        flatten(raw_df, strict_settings).select("event_name").collect()

"""Flatten nested hits into rows with a session key, funnel parameters and flags."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.functions import bags
from entrylens.functions.texts import contains_any, is_one_of
from entrylens.functions.times import parse_day
from entrylens.functions.urls import without_query
from entrylens.settings import DEFAULT_SETTINGS, Settings

TEXT_PARAMETERS = [
    "page_location",
    "type_page",
    "demande_intention",
    "is_id_tracking",
    "id_tracking",
    "univers_affichage",
    "sous_univers",
]

# Flattened hit columns intended for export. `flatten` also returns internal columns for other operators.
FLAT_COLUMNS = [
    "user_pseudo_id",
    "session_key",
    "event_timestamp",
    "event_date",
    "event_name",
    *TEXT_PARAMETERS,
    "user_logged",
    "transaction_id",
    "page",
    "in_scope",
    "is_tracking",
    "is_logged",
    "is_progress",
    "is_converting",
]


def flatten(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten each nested hit into one row without a shuffle. Unused fields are pruned from the scan.

    `session_key` is the visitor id and session id joined by a dash, or null if either is missing. Repeated string
    parameters resolve to their maximum value. `page` is the URL without its query string. Flags are never null.
    Site-specific values are mapped to flags here, so downstream operators need no settings. Columns in `keep` are
    passed through.
    """
    if settings.strict:
        error = first_blocking_error(settings)
        message = F.format_string("hit at %s has a fault: %s", "event_timestamp", error)
        raw = raw.filter(F.assert_true(error.isNull(), message).isNull())
    extracted_columns, *projections = _build_projections(settings)
    hits = raw.select(*extracted_columns, *keep)
    for columns in projections:
        hits = hits.select(*columns)
    return hits


def dated_hits(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return flattened hits with a valid date, the input to all session and funnel operators."""
    return flatten(raw, settings).filter(F.col("event_date").isNotNull())


def session_key(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Build a nested hit's session key. It includes the visitor id, as session ids are only unique per visitor."""
    session_id = bags.first_integer(F.col("event_params"), settings.keys.session_id)
    return F.concat("user_pseudo_id", F.lit("-"), session_id.cast("string"))


def blocking_error_conditions(
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, Column]:
    """Return the conditions under which a nested hit fails strict validation, keyed by error name."""
    return {
        "bad_date": parse_day(F.col("event_date")).isNull(),
        "repeated_session_id": bags.has_duplicate_key(
            F.col("event_params"), settings.keys.session_id
        ),
        "repeated_login": bags.has_duplicate_key(
            F.col("user_properties"), settings.keys.user_logged
        ),
    }


def first_blocking_error(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return the name of a nested hit's first blocking error, or null if the hit is valid."""
    return F.coalesce(
        *(
            F.when(condition, name)
            for name, condition in blocking_error_conditions(settings).items()
        )
    )


def is_test_visitor(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return whether a hit is test traffic. Never null, and always false if the prefix is empty."""
    visitor = F.col("user_pseudo_id")
    prefix = settings.test_visitor_prefix
    return visitor.isNotNull() & visitor.startswith(prefix) if prefix else F.lit(False)


def is_in_scope(universes: Sequence[str], sub_universes: Sequence[str]) -> Column:
    """Return whether a flattened hit matches one of the universes and one of the sub-universes. Never null."""
    return is_one_of(F.col("univers_affichage"), universes) & is_one_of(
        F.col("sous_univers"), sub_universes
    )


@cache
def _build_projections(settings: Settings) -> list[list[Column]]:
    """Build the projections to apply in sequence. Cached because streaming jobs flatten every micro-batch."""
    string_entries = F.col("texts")
    all_columns = F.col("*")
    # Spark inlines expressions into filters, but not through a generator. This one ensures one evaluation per hit.
    barrier = [F.expr("* EXCEPT (costly)"), F.inline(F.array("costly"))]
    parameters = [
        bags.max_string(string_entries, getattr(settings.keys, name)).alias(name)
        for name in TEXT_PARAMETERS
    ]
    return [
        _extracted_columns(settings),
        barrier,
        [all_columns, *parameters],
        [all_columns, *_derived_columns(settings)],
    ]


def _extracted_columns(settings: Settings) -> list[Column]:
    return [
        *map(
            F.col,
            [
                "user_pseudo_id",
                "user_id",
                "event_timestamp",
                "event_name",
                "received_at",
            ],
        ),
        bags.first_string(F.col("user_properties"), settings.keys.user_logged).alias(
            "user_logged"
        ),
        F.col("ecommerce.transaction_id"),
        F.col("ecommerce.purchase_revenue"),
        F.col("device.category").alias("device"),
        F.struct(
            session_key(settings).alias("session_key"),
            parse_day(F.col("event_date")).alias("event_date"),
            bags.sorted_string_entries(F.col("event_params")).alias("texts"),
        ).alias("costly"),
    ]


def _derived_columns(settings: Settings) -> list[Column]:
    event = F.col("event_name")
    intent = F.col("demande_intention")
    in_scope = is_in_scope(settings.universes, settings.sub_universes)
    has_tracking_code = (
        F.col("is_id_tracking").eqNullSafe(settings.tracking_value)
        & F.col("id_tracking").isNotNull()
    )
    columns = {
        "page": without_query(F.col("page_location")),
        "in_scope": in_scope,
        "is_tracking": event.eqNullSafe(settings.tracking_event) & has_tracking_code,
        "is_logged": F.col("user_logged").eqNullSafe(settings.logged_value),
        "is_progress": contains_any(F.col("type_page"), settings.progress_markers),
        "is_converting": event.eqNullSafe(settings.purchase_event)
        & F.col("transaction_id").isNotNull()
        & in_scope,
        "is_page_view": event.eqNullSafe(settings.page_event),
        "is_start": event.eqNullSafe(settings.start_event),
        "is_tracked_event": is_one_of(
            event,
            (settings.tracking_event, settings.page_event, settings.purchase_event),
        ),
        "is_test": is_test_visitor(settings),
        "states_intent": intent.isNotNull() & (intent != settings.unstated_intent),
    }
    return [value.alias(name) for name, value in columns.items()]

"""Temporary views and functions for ad hoc Spark SQL queries.

:func:`register_views_and_functions` creates these views in the session:

* ``events``: the event log.
* ``players``: one row per installed player, with their cohort, source, device and outcomes.
* ``player_variants``: one row per player and experiment.

``json_text``, ``json_int``, ``json_number`` and ``json_flag`` each take a JSON string and a top-level
field name. They parse it as the reports do, and return '', 0 or false if it is missing or invalid.
"""

from pyspark.sql import DataFrame

from playtally.functions.json_values import SENTINEL_KEY, STRICT_JSON_OPTIONS
from playtally.functions.payload import DOLLARS
from playtally.operators.experiments.groups import get_player_variants
from playtally.operators.players import INSTALL_COLUMNS, get_installed_players


def _json_field_sql(value_type: str) -> str:
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in STRICT_JSON_OPTIONS.items()
    )
    with_sentinel = f"""'[' || document || ',{{"{SENTINEL_KEY}":true}}]'"""
    parsed = f"from_json({with_sentinel}, 'array<map<string, {value_type}>>', map({options}))"
    return f"get({parsed}, if(map_contains_key(get({parsed}, 1), '{SENTINEL_KEY}'), 0, NULL))[field]"


_DECIMAL_SQL_TYPE = DOLLARS.simpleString()
_TYPED = _json_field_sql("variant")
_SPELLED = _json_field_sql("string")

# Function name -> (return type, SQL body).
_SQL_FUNCTIONS = {
    "json_text": (
        "string",
        f"if(schema_of_variant({_TYPED}) = 'STRING', CAST({_TYPED} AS string), '')",
    ),
    "json_int": ("bigint", f"coalesce(try_cast({_SPELLED} AS bigint), 0)"),
    "json_number": (
        _DECIMAL_SQL_TYPE,
        f"coalesce(try_cast({_SPELLED} AS {_DECIMAL_SQL_TYPE}), 0)",
    ),
    "json_flag": ("boolean", f"{_SPELLED} <=> 'true'"),
}


def register_views_and_functions(events: DataFrame) -> None:
    """Register the temporary views over ``events`` and the JSON functions in its Spark session."""
    events.createOrReplaceTempView("events")
    get_installed_players(
        events, [*INSTALL_COLUMNS, "platform", "country"]
    ).createOrReplaceTempView("players")
    get_player_variants(events).createOrReplaceTempView("player_variants")
    for name, (return_type, body) in _SQL_FUNCTIONS.items():
        signature = f"{name}(document string, field string) RETURNS {return_type}"
        events.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}"
        )

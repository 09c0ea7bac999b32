"""Typed sensor and power readings from the lines of landing files."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorlake.functions import json_members as members
from rotorlake.functions.names import alias_with_source_name
from rotorlake.functions.text import NON_FINITE_LITERALS, to_decimal_number, to_integer
from rotorlake.schemas import (
    BIGINT,
    DOUBLE,
    FLOAT,
    ORIGIN,
    POWER_MEASURES,
    RAW_MEASURES,
    READING,
    TIMESTAMP,
)
from rotorlake.sources.json_lines import IS_PLAIN, Field, LineFormat

EXTRA_KEYS = "extra_keys"

# So many of the known keys go into the pattern that spares most lines a parse.
_USUAL_KEYS = 32

# Epoch seconds of the first and the last second of the years 1 to 9999.
_EPOCH_SECONDS = (-62_135_596_800, 253_402_300_799)


def _parse_power_timestamp(token: Column) -> Column:
    seconds = members.as_integer(token)
    from_epoch = F.when(seconds.between(*_EPOCH_SECONDS), F.timestamp_seconds(seconds))
    return F.coalesce(members.as_instant(token), from_epoch)


def _parse_power_measure(token: Column) -> Column:
    word = members.as_string(token)
    non_finite = F.when(word.isin(*NON_FINITE_LITERALS), word.try_cast("double"))
    return F.coalesce(members.as_number(token), non_finite).cast("float")


SENSOR_LINE_FORMAT = LineFormat(
    {
        "id": Field("ID", BIGINT, members.as_integer),
        "ts": Field("TIMESTAMP", TIMESTAMP, members.as_instant),
        **{
            name: Field(name.upper(), DOUBLE, members.as_number)
            for name in RAW_MEASURES
        },
    },
    upper_case_keys=True,
    pick=members.only_token,
)

POWER_LINE_FORMAT = LineFormat(
    {
        "turbine_id": Field("turbine_id", BIGINT, members.as_integer),
        "ts": Field("date", TIMESTAMP, _parse_power_timestamp),
        **{name: Field(name, FLOAT, _parse_power_measure) for name in POWER_MEASURES},
    },
    upper_case_keys=False,
    pick=members.last_token,
)

SENSOR_KEYS = {name: field.key for name, field in SENSOR_LINE_FORMAT.fields.items()}


def _parse_sensor(lines: DataFrame, further_keys: list[str]) -> DataFrame:
    """Add the sensor columns and `problem`, the first reason why the line is not clean."""
    unknown = members.keys_beyond([*SENSOR_LINE_FORMAT.keys, *further_keys])
    problem = (
        F.when(F.col(IS_PLAIN), None)
        .when(F.isnull(members.KEYS_COLUMN), "malformed")
        .when(
            F.exists(F.lit(SENSOR_LINE_FORMAT.keys), members.is_repeated),
            "repeated_key",
        )
        .when(SENSOR_LINE_FORMAT.has_misfit(), "wrong_type")
        .when(F.array_size(unknown) > 0, "unknown_key")
    )
    return SENSOR_LINE_FORMAT.parse(lines).withColumn("problem", problem)


def bronze_rows(
    lines: DataFrame, text_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """One bronze row per sensor line that is not blank.

    Keys match regardless of ASCII case. Every value that fits its column is kept. A line that is
    malformed or has a misfit, a repeated key or an unknown key is `rescued`: `rescued_data` then
    holds the whole line, so that nothing is lost. `text_columns` maps further upper-case keys to
    the names of text columns that take their values; `extra_keys` then lists those a line has, and
    a key that is still unknown is an error.
    """
    parsed = _parse_sensor(lines, list(text_columns or ()))
    extras = []
    if text_columns is not None:
        further = F.array_except(members.KEYS_COLUMN, F.lit(SENSOR_LINE_FORMAT.keys))
        further = members.fail_on_unknown_keys(
            [*SENSOR_LINE_FORMAT.keys, *text_columns], further
        )
        texts = members.map_from_keys(
            further, lambda key: members.as_text(members.last_filled_token(key))
        )
        parsed, texts = parsed.withColumn("_texts", texts), F.col("_texts")
        extras = [F.map_keys(texts).alias(EXTRA_KEYS)]
        extras += [
            alias_with_source_name(texts[key], name, key)
            for key, name in text_columns.items()
        ]
    rescued = F.isnotnull("problem")
    return parsed.select(
        *ORIGIN,
        *SENSOR_LINE_FORMAT.fields,
        rescued.alias("rescued"),
        F.when(rescued, F.col("payload")).alias("rescued_data"),
        *extras,
    )


def _filter_without_pushdown(parsed: DataFrame, condition: Column) -> DataFrame:
    # A filter would be pushed below the parse and repeat it for each use; a generator is not.
    once_or_never = F.array_compact(F.array(F.when(condition, True)))
    return parsed.withColumn("_kept", F.explode(once_or_never)).drop("_kept")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The sensor lines that cannot reach silver, each with the first `reason` that applies."""
    reason = F.coalesce("problem", F.when(F.isnull("id"), "missing_id"))
    checked = _parse_sensor(lines, []).select(
        *ORIGIN, reason.alias("reason"), "payload"
    )
    return _filter_without_pushdown(checked, F.isnotnull("reason"))


def _allow_quoted_numbers(field: Field) -> Field:
    number = {BIGINT: to_integer, DOUBLE: to_decimal_number}.get(field.kind)
    return (
        replace(field, read=lambda token: number(members.as_text(token)))
        if number
        else field
    )


def recover_readings(rejected: DataFrame) -> DataFrame:
    """The readings in rejected lines that have no worse fault than quoted numbers or unknown keys.

    Nothing is guessed: a line without a turbine or with a value that still does not fit stays out.
    """
    fields = {
        name: _allow_quoted_numbers(field)
        for name, field in SENSOR_LINE_FORMAT.fields.items()
    }
    lenient = replace(SENSOR_LINE_FORMAT, fields=fields)
    parsed = lenient.parse(
        rejected.filter(F.col("reason").isin("wrong_type", "unknown_key"))
    )
    whole = _filter_without_pushdown(parsed, F.isnotnull("id") & ~lenient.has_misfit())
    return whole.select(*ORIGIN, "reason", *READING)


def find_unknown_keys(lines: DataFrame, known: list[str]) -> DataFrame:
    """Each distinct top-level `key` of the lines that is not `known`, in upper case."""
    # Every key follows a brace or a comma, so most lines can be ruled out without being parsed.
    usual = [key for key in known[:_USUAL_KEYS] if key.isalnum()]
    other_key = rf'[{{,]\s*+"(?!(?:{"|".join(usual) or "(?!)"})")'
    suspects = lines.filter(F.col("payload").rlike(other_key))
    named = members.with_key_names(
        members.with_json_members(suspects, F.col("payload")), True
    )
    keys = named.select(F.explode(F.array_distinct(members.KEYS_COLUMN)).alias("key"))
    return keys.filter(~F.col("key").isin(known)).distinct()


def power_rows(lines: DataFrame) -> DataFrame:
    """One power reading per line that is not blank, under the fixed power schema.

    Keys match exactly and the last of two equal keys counts. A value that does not fit is null in
    its own column; a line that is no JSON object is null in all.
    """
    return POWER_LINE_FORMAT.parse(lines).select(*POWER_LINE_FORMAT.fields)


# The same readings of the lines in DuckDB's SQL, which the tests compare the jobs with.


def _members_sql(table: str) -> str:
    return f"""
    SELECT l.*, m.key AS spelled,
           translate(m.key, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name,
           m.id AS position, m.value ->> '$' AS content,
           CASE WHEN m.type = 'NULL' THEN NULL WHEN m.type = 'VARCHAR' THEN 'string'
                WHEN m.type IN ('BIGINT', 'UBIGINT')
                    THEN if(TRY_CAST(content AS BIGINT) IS NULL, 'double', 'integer')
                ELSE lower(m.type) END AS kind
    FROM (
        SELECT *, json_valid(payload) AND regexp_matches(payload, '^\\s*{{') AS is_object
        FROM {table} WHERE trim(payload, ' ') <> ''
    ) l LEFT JOIN json_each(if(is_object, payload, '{{}}')) m ON true
    """


SENSOR_MEMBERS_SQL = _members_sql("sensor_landing")

ISO_TIME_SQL = (
    r"'^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?$'"
)

_INSTANT_SQL = f"""
if(kind = 'string' AND content ~ {ISO_TIME_SQL}, TRY_CAST(content AS TIMESTAMPTZ), NULL)
"""
_INTEGER_SQL = "if(kind = 'integer', TRY_CAST(content AS BIGINT), NULL)"
_NUMBER_SQL = "if(kind IN ('integer', 'double'), TRY_CAST(content AS DOUBLE), NULL)"

_SENSOR_VALUES_SQL = ", ".join(
    f"if(count(*) FILTER (name = '{SENSOR_KEYS[column]}') = 1, "
    f"max({value}) FILTER (name = '{SENSOR_KEYS[column]}'), NULL) AS {column}"
    for column, value in {
        "id": _INTEGER_SQL,
        "ts": _INSTANT_SQL,
        **dict.fromkeys(RAW_MEASURES, _NUMBER_SQL),
    }.items()
)

PARSED_SENSOR_LINES_SQL = f"""
SELECT file_name, line_no, payload, {_SENSOR_VALUES_SQL},
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN count(name) FILTER (known) > count(DISTINCT name) FILTER (known)
                THEN 'repeated_key'
            WHEN bool_or(known AND kind IS NOT NULL AND CASE name
                WHEN 'ID' THEN {_INTEGER_SQL} IS NULL WHEN 'TIMESTAMP' THEN {_INSTANT_SQL} IS NULL
                ELSE {_NUMBER_SQL} IS NULL END) THEN 'wrong_type'
            WHEN bool_or(NOT known) THEN 'unknown_key' END AS problem
FROM (SELECT *, name IN {tuple(SENSOR_KEYS.values())} AS known FROM ({SENSOR_MEMBERS_SQL}))
GROUP BY file_name, line_no, payload, is_object
"""

_POWER_VALUES_SQL = ", ".join(
    f"""arg_max_null(if(kind IN ('integer', 'double') OR content IN {NON_FINITE_LITERALS},
                        TRY_CAST(content AS FLOAT), NULL), position)
        FILTER (spelled = '{column}') AS {column}"""
    for column in POWER_MEASURES
)

POWER_ROWS_SQL = f"""
SELECT arg_max_null({_INTEGER_SQL}, position) FILTER (spelled = 'turbine_id') AS turbine_id,
       arg_max_null(coalesce({_INSTANT_SQL}, try(to_timestamp({_INTEGER_SQL}))), position)
           FILTER (spelled = 'date') AS ts,
       {_POWER_VALUES_SQL}
FROM ({_members_sql("power_landing")}) GROUP BY file_name, line_no
"""

"""Parsing, validation and reject handling for the lines of delivered loan files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    replace,
    split,
    struct,
    when,
)

from loanrisk.functions.columns import sum_where
from loanrisk.functions.months import PERIOD_PATTERN, is_valid_period
from loanrisk.functions.parsing import is_blank, parse_double, parse_int
from loanrisk.schemas import (
    LOAN_FIELDS,
    LOAN_FILE_LAYOUT,
    NUMERIC_LOAN_FIELDS,
    PERIOD_COLUMN,
)

_FIELD_POSITIONS = {field.name: field.position for field in LOAN_FILE_LAYOUT}
_PARSERS = {"int": parse_int, "double": parse_double}
_MIN_FIELD_COUNT = max(_FIELD_POSITIONS.values()) + 1


def _build_field_prefix_pattern(position: int) -> str:
    """Build a regex matching the part of a line before the field at ``position``."""
    return rf"^(?:[^|]*+\|){{{position}}}"


# Patterns a line must match to be loaded into the panel, keyed by rejection reason.
_VALIDATION_PATTERNS = {
    "too_few_fields": _build_field_prefix_pattern(_MIN_FIELD_COUNT - 1),
    "no_loan_id": _build_field_prefix_pattern(_FIELD_POSITIONS["loan_id"]) + "[^|]",
    "bad_period": _build_field_prefix_pattern(_FIELD_POSITIONS[PERIOD_COLUMN])
    + PERIOD_PATTERN
    + r"\|",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the 26 typed loan fields, dropping blank lines.

    Empty, missing or unparseable fields become null. Text fields are otherwise left unchanged.
    """
    return _parse_typed_fields(lines.filter(~is_blank("line_text")))


def field_count() -> Column:
    """Count the pipe-delimited fields in ``line_text``."""
    without_separators = replace("line_text", lit("|"))
    return octet_length("line_text") - octet_length(without_separators) + 1


def accepted_records(lines: DataFrame) -> DataFrame:
    """Return typed records for the lines that have all fields, a loan id and a valid period."""
    return _parse_typed_fields(lines.filter(_is_valid_line()))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw non-blank lines that fail validation, each with its first rejection reason."""
    line = col("line_text")
    reasons = (
        when(~line.rlike(pattern), reason)
        for reason, pattern in _VALIDATION_PATTERNS.items()
    )
    return lines.filter(~_is_valid_line() & ~is_blank(line)).select(
        "line_id",
        "file_name",
        coalesce(*reasons).alias("reason"),
        field_count().alias("field_count"),
        line,
    )


def build_reject_report(lines: DataFrame) -> DataFrame:
    """Report valid, empty and rejected counts and the most common reject per file and typed field."""
    validity_checks = {
        name: value.isNotNull() for name, value in _parse_numeric_fields().items()
    }
    validity_checks[PERIOD_COLUMN] = is_valid_period(PERIOD_COLUMN)
    # Map valid values to null so that a file's fully valid lines collapse into a single group.
    invalid_values = _extract_text_fields(lines.filter(~is_blank("line_text"))).select(
        "file_name",
        *(
            when(is_valid, None).otherwise(coalesce(name, lit(""))).alias(name)
            for name, is_valid in validity_checks.items()
        ),
    )
    value_counts = (
        invalid_values.groupBy(invalid_values.columns)
        .count()
        .unpivot(["file_name", "count"], list(validity_checks), "field_name", "text")
        .groupBy("file_name", "field_name", "text")
        .agg(F.sum("count").alias("lines"))
    )
    text = col("text")
    top_rejected_value = F.min(when(text != "", struct(-col("lines"), text)))["text"]
    return value_counts.groupBy("file_name", "field_name").agg(
        sum_where(text.isNull(), "lines").alias("valid_count"),
        sum_where(text == "", "lines").alias("empty_count"),
        sum_where(text != "", "lines").alias("rejected_count"),
        top_rejected_value.alias("top_rejected_value"),
    )


def _is_valid_line() -> Column:
    lookaheads = "".join(f"(?={pattern})" for pattern in _VALIDATION_PATTERNS.values())
    return col("line_text").rlike(f"^{lookaheads}")


def _extract_text_fields(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with a string column per loan field, null where the line is too short."""
    # Limit the split to skip unused trailing fields.
    split_lines = lines.withColumn(
        "fields", split("line_text", r"\|", _MIN_FIELD_COUNT + 1)
    )
    field_exprs = (
        f"get(fields, {position}) AS {name}"
        for name, position in _FIELD_POSITIONS.items()
    )
    return split_lines.selectExpr("* EXCEPT (line_text, fields)", *field_exprs)


def _parse_typed_fields(lines: DataFrame) -> DataFrame:
    numeric_columns = _parse_numeric_fields()
    text_columns = {
        name: expr(f"nullif({name}, '')")
        for name in LOAN_FIELDS
        if name not in numeric_columns
    }
    return _extract_text_fields(lines).withColumns(numeric_columns | text_columns)


def _parse_numeric_fields() -> dict[str, Column]:
    return {name: _PARSERS[LOAN_FIELDS[name]](name) for name in NUMERIC_LOAN_FIELDS}

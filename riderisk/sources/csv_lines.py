"""CSV records stored one physical line per row, parsed inside the JVM.

Both raw inputs arrive as tables of CSV lines grouped into members (a member
is one CSV file; its ``line_no`` 1 is the header).  Each line is one RFC 4180
record: comma separated, fields optionally wrapped in double quotes, a doubled
quote standing for a quote inside a quoted field.

Parsing is expressed with built-in functions only (``rlike``, ``split``,
``transform``), so it stays in whole-stage-generated JVM code and never ships
rows to Python:

* a line is *well formed* when it matches the strict record grammar below -
  every quote closed and a closing quote followed by a comma or the end;
* its fields come from splitting on commas outside quotes and unquoting;
* a *data row* is a well-formed, non-empty line after the header with as many
  fields as the header that is not a copy of the header.

Every line needs its member's header.  The per-member header table has one row
per CSV file, so it is broadcast after the size of its texts is checked; past the
limit the join falls back to a shuffle join, which adaptive execution splits
when one member holds most of the lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One record: quoted fields may hold commas and doubled quotes; unquoted
# fields hold neither commas nor quotes.  Possessive quantifiers keep the
# match linear on long junk lines.
RECORD_PATTERN = r'^(?:"(?:[^"]++|"")*+"|[^",]*+)(?:,(?:"(?:[^"]++|"")*+"|[^",]*+))*+$'

# One field with its leading comma.  Matching ``"," + line`` field by field is
# linear in the line length, and every match consumes its comma, so empty
# fields are never skipped.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'

# Characters of header text that are broadcast at most.  A row also holds the
# split header, which makes it about three times as large.
DEFAULT_HEADER_BROADCAST_LIMIT = 32_000_000

DATA = "data"
HEADER = "header"
EMPTY = "empty"
FIELDS = "fields"


def is_well_formed(line: Column) -> Column:
    """True when the line is one complete RFC 4180 record.

    A line without any quote is always well formed, so only quoted lines pay
    for the regular expression.
    """
    return ~line.contains('"') | line.rlike(RECORD_PATTERN)


def split_record(line: Column) -> Column:
    """Split a well-formed record into its unquoted field texts.

    Empty fields stay empty strings here; callers turn them into NULL where a
    value is read.
    """
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), F.lit(1)),
                         _unquote)
    # Many exports quote every field.  Without quotes inside fields, the marks between them separate them.
    inner = F.substr(line, F.lit(2), F.length(line) - F.lit(2))
    all_quoted = line.startswith('"') & line.endswith('"') & (F.length(line) > 1) & ~F.replace(inner, F.lit('","'), F.lit("")).contains('"')
    return (F.when(~line.contains('"'), F.split(line, ",", -1)).when(all_quoted, F.split(inner, '","', -1)).otherwise(quoted))


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_value(fields: Column, position: Column) -> Column:
    """The field at a 1-based position, NULL when absent or empty."""
    return F.nullif(F.try_element_at(fields, position), F.lit(""))


def alias_position(header_fields: Column, aliases: Sequence[str]) -> Column:
    """1-based position of the first alias present in the header, else NULL.

    Matching is exact and case-sensitive; aliases are tried in order.
    """
    positions = [F.nullif(F.array_position(header_fields, F.lit(a)).cast("int"), F.lit(0))
                 for a in aliases]
    return F.coalesce(*positions) if len(positions) > 1 else positions[0]


def member_headers(lines: DataFrame, keys: Sequence[str],
                   positions: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """One row per member: its header text, header fields and field count.

    ``positions`` maps output names to header aliases; for each, the 1-based
    position of the first alias present is added as ``pos_<name>``, so that
    per-line work is a plain array lookup.
    """
    headers = (lines.where(F.col("line_no") == 1)
               .groupBy(*keys).agg(F.min("line").alias("header")))
    header_fields = split_record(F.col("header"))
    headers = headers.select(*keys, "header", header_fields.alias("header_fields"))
    extra = [F.size("header_fields").alias("n_header")]
    for name, aliases in (positions or {}).items():
        extra.append(alias_position(F.col("header_fields"), aliases).alias(f"pos_{name}"))
    return headers.select("*", *extra)


def attach_headers(lines: DataFrame, headers: DataFrame, keys: Sequence[str],
                   broadcast_limit: int = DEFAULT_HEADER_BROADCAST_LIMIT) -> DataFrame:
    """Join every line to its member's header.

    The header texts are measured first; within ``broadcast_limit`` characters
    they are broadcast, so the (large) line table is never shuffled.
    """
    size = headers.agg(F.sum(F.length("header") + 1)).first()[0] or 0
    small = size <= broadcast_limit
    side = F.broadcast(headers) if small else headers
    return lines.join(side, list(keys), "left")


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and ``well_formed``, computed once per line.

    They need no header, so they are computed before the header join; later
    filters then refer to the columns instead of repeating the split.
    """
    line = F.col("line")
    return lines.select("*", split_record(line).alias("fields"), is_well_formed(line).alias("well_formed"))


def classify_lines(with_headers: DataFrame) -> DataFrame:
    """Add ``kind`` to split lines that carry their member header.

    ``kind`` is NULL for the header line itself, ``data`` for a data row and
    otherwise the reason the line is rejected: ``header`` (a repeated header),
    ``empty`` or ``fields`` (wrong field count, or a quote left open or
    followed by other characters).  In a member without a first line there is
    no field count to match, so all its lines are ``fields``.
    """
    line = F.col("line")
    kind = (F.when(F.col("line_no") == 1, F.lit(None).cast("string"))
            .when(F.col("header").isNull(), F.lit(FIELDS))
            .when(line == F.col("header"), F.lit(HEADER))
            .when(line == "", F.lit(EMPTY))
            .when(~F.col("well_formed"), F.lit(FIELDS))
            .when(F.size("fields") != F.col("n_header"), F.lit(FIELDS))
            .otherwise(F.lit(DATA)))
    return with_headers.select("*", kind.alias("kind")).drop("well_formed")


def parse_members(lines: DataFrame, keys: Sequence[str],
                  positions: Mapping[str, Sequence[str]] | None = None,
                  broadcast_limit: int = DEFAULT_HEADER_BROADCAST_LIMIT) -> DataFrame:
    """Classify every line of every member against that member's header."""
    headers = member_headers(lines, keys, positions)
    return classify_lines(attach_headers(split_lines(lines), headers, keys, broadcast_limit))

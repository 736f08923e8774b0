"""Parse CSV content stored in a string column, where each file has its own header.

Spark's CSV reader applies one column order to all files in a scan, and ``from_csv`` needs the field count in advance,
so input files are parsed with built-in regex functions instead. Every quantifier is possessive, so matching takes
linear time and does not grow the stack, regardless of field length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimrisk.functions.sql import literal, project, quoted

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'(?s)"({_QUOTED_CONTENT})"?+(.*+)'
_FIELD_AND_COMMA = rf'((?:"{_QUOTED_CONTENT}")?+[^,]*+),'
_WELL_QUOTED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")[^,\r\n]*+)'


def _build_line_pattern(field: str, line_end: str) -> str:
    return rf"(?!\A\x{{FEFF}}|{line_end}|\z){field}(?:,{field})*+"


# Both patterns match one header or record. The first is for well-formed files with LF or CRLF line endings. The second
# also treats a lone CR as a line ending, and an unclosed quote consumes the rest of the file.
LF_LINE_PATTERN = _build_line_pattern(
    rf'(?:"{_QUOTED_CONTENT}")?+(?:[^,\r\n]++|\r(?!\n))*+', r"\r?\n"
)
ANY_LINE_PATTERN = _build_line_pattern(
    rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\r\n]*+', r"[\r\n]"
)


def split_lines(text: str, line_pattern: str = LF_LINE_PATTERN) -> str:
    """Split a file into its header and records, preserving quoted line breaks and dropping empty lines and the BOM."""
    return f"regexp_extract_all({text}, r'{line_pattern}', 0)"


def take_first_lines(text: str, n_lines: int) -> str:
    """Truncate a file after ``n_lines`` lines, as matched by ``ANY_LINE_PATTERN``, without scanning the rest."""
    return rf"regexp_extract({text}, r'\A\x{{FEFF}}?+(?:[\r\n]*+{ANY_LINE_PATTERN}){{0,{int(n_lines)}}}+', 0)"


def strip_bom(text: str) -> str:
    """Remove a leading byte-order mark (BOM) from ``text``."""
    return rf"if(startswith({text}, '\uFEFF'), substr({text}, 2), {text})"


def has_unclosed_quote(line: str) -> str:
    """Check whether the last field of a line is missing its closing quote."""
    pattern = rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'
    return f"""(contains({line}, '"') AND {line} RLIKE r'{pattern}')"""


def is_well_quoted(line: str) -> str:
    """Check that every quoted field ends at its closing quote and no unquoted field contains a line break."""
    is_plain = rf"""NOT (contains({line}, '"') OR contains({line}, '\r') OR contains({line}, '\n'))"""
    return rf"({is_plain} OR {line} RLIKE r'\A{_WELL_QUOTED_FIELD}(?:,{_WELL_QUOTED_FIELD})*+\z')"


def has_extra_fields(line: str, max_fields: str) -> str:
    """Check whether a line has more than ``max_fields`` fields, including empty ones.

    A cheap comma check runs first, so most lines skip the regex count.
    """
    field_count = f"regexp_count({line} || ',', r'{_FIELD_AND_COMMA}')"
    return f"(substring_index({line}, ',', {max_fields}) != {line} AND {field_count} > {max_fields})"


def split_fields(line: str) -> str:
    """Split a line into fields, stripping enclosing quotes and unescaping doubled quotes.

    Text after a closing quote is kept as part of the field.
    """
    content, suffix = (
        f"regexp_extract(field, r'{_QUOTED_FIELD}', {group})" for group in (1, 2)
    )
    unquoted = f"""if(startswith(field, '"'), replace({content}, '""', '"') || {suffix}, field)"""
    parsed_fields = f"transform(regexp_extract_all({line} || ',', r'{_FIELD_AND_COMMA}', 1), field -> {unquoted})"
    return f"""if(contains({line}, '"'), {parsed_fields}, split({line}, ','))"""


def parse_header(text: str, line_pattern: str = LF_LINE_PATTERN) -> str:
    """Return a file's column names, or an empty array if it has no header."""
    first_line = (
        f"array_remove(array(regexp_extract({text}, r'{line_pattern}', 0)), '')"
    )
    return f"flatten(transform({first_line}, line -> {split_fields('line')}))"


def bind_records(
    files_df: DataFrame,
    text_column: str,
    field_names: Sequence[str],
    row_limit: int | None = None,
    keep_empty: bool = False,
    line_pattern: str = LF_LINE_PATTERN,
) -> DataFrame:
    """Explode CSV files into one row per record.

    The output has every input column except ``text_column``, a 1-based ``record_no``, and the ``field_names`` columns.
    Fields are resolved per file by exact header name, and are null if missing from the header or the record is short.
    ``row_limit`` keeps only the first records of each file. With ``keep_empty``, a file with no records produces one
    row with a null ``record_no``.
    """
    file_columns = [name for name in files_df.columns if name != text_column]
    lines_df = project(
        files_df,
        *file_columns,
        header=parse_header(text_column, line_pattern),
        lines=split_lines(text_column, line_pattern),
    )
    positions = ", ".join(
        f"int(array_position(header, {literal(name)}) - 1)" for name in field_names
    )
    positions_df = project(
        lines_df, *file_columns, "lines", positions=f"array({positions})"
    )

    data_lines = (
        f"slice(lines, 2, {'size(lines)' if row_limit is None else int(row_limit)})"
    )
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    # Pass the positions through the generator so that Spark does not recompute them for every record.
    explode_expr = f"{explode_fn}(transform({data_lines}, line -> struct(line, positions))) AS (line_no, entry)"
    records_df = project(
        positions_df.selectExpr(*map(quoted, file_columns), explode_expr),
        *file_columns,
        record_no="line_no + 1L",
        positions="entry.positions",
        fields=split_fields("entry.line"),
    )
    field_exprs = {
        name: f"get(fields, positions[{index}])"
        for index, name in enumerate(field_names)
    }
    return project(records_df, *file_columns, "record_no", **field_exprs)

"""Read CSV files of unknown dialect in parallel, even when values contain line breaks.

Spark's CSV reader needs a separator, an encoding and one schema for all files, and reads each file
in a single task in multiline mode. This scan instead makes two passes over the raw lines.

A quote opens a value only at the start of a field; elsewhere it is a literal, as in ``5" disk``.
The quote state at the end of a line therefore depends on the state at its start, so each line is
evaluated for both: ``opens`` means it ends inside quotes when it starts outside, and ``stays``
means it ends inside quotes when it starts inside. These flags compose from lines to splits (Ge et
al., "Speculative Distributed CSV Data Parsing", SIGMOD 2019), and a prefix scan over a file's
splits gives the actual starting state of each.

The first pass aggregates statistics per split: the two flags, UTF-8 validity, the first line, and
how consistently each candidate separator occurs outside quotes. Only splits that overlap multiline
values are shuffled, to merge their lines into records. Each file's encoding and separator are
inferred from these statistics. File metadata stays in a DataFrame, including that of rejected
files, and only distinct headers are collected to the driver.

The second pass parses the records of all layouts into fields using built-in expressions.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    decode,
    expr,
    format_string,
    get,
    inline,
    is_valid_utf8,
    lag,
    last,
    lead,
    least,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ballotlink.errors import JobError, SchemaError, MissingInputError
from ballotlink.functions.values import first_matching_case
from ballotlink.operators.columns import (
    clean_names,
    create_literal_df,
    quoted,
    with_computed,
)
from ballotlink.sources.folders import materialize

NULL_TOKEN = "NA"
# Separators that can be inferred, in tie-break order.
SEPARATORS = {",": "comma", ";": "semicolon", "\t": "tab"}
ENCODINGS = UTF_8, LATIN_1, WINDOWS_1252 = "UTF-8", "Latin-1", "Windows-1252"
# A value spanning whole splits that total more bytes than this is treated as an unclosed quote.
RUNAWAY_BYTES = 2**26

# Unless this is set, split boundaries depend on the number of currently active executors.
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SPLIT_KEYS = ("file", "start", "split")
_LAYOUT_SCHEMA = "layout long, separator string, width int, positions array<int>"
_OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'
# Latin-1 control codes are printable characters (e.g. curly quotes) or unassigned in Windows-1252.
_CP1252_CHAR_MAP = {
    chr(code): bytes([code]).decode("cp1252", "ignore") for code in range(0x80, 0xA0)
}
# Prefix of the optional first line that declares a file's separator to spreadsheet programs.
_SEPARATOR_HINT_PREFIX = "sep="


class Dialect(NamedTuple):
    """CSV format options; any option left as None is inferred per file.

    With ``multiline`` disabled every line is a record, so an unclosed quote corrupts only its own
    line. ``fallback`` is the encoding assumed for a file that is not valid UTF-8.
    """

    separator: str | None = None
    encoding: str | None = None
    multiline: bool = True
    fallback: str = LATIN_1

    @property
    def separators(self) -> list[str]:
        """The candidate separators for a file."""
        return list(self.separator or SEPARATORS)

    def validate(self) -> None:
        """Raise a ``JobError`` for an unsupported encoding or an invalid separator."""
        for encoding in (self.encoding or UTF_8, self.fallback):
            if encoding not in ENCODINGS:
                raise JobError(
                    f"the encoding must be one of {ENCODINGS}, not {encoding!r}"
                )
        if len(self.separator or ",") != 1 or self.separator in ('"', "\r", "\n"):
            raise JobError(f"{self.separator!r} cannot be a separator")


class HeaderLayout(NamedTuple):
    """A distinct header and an example file that uses it."""

    key: int
    separator: str
    header: list[str]
    example: str

    @property
    def names(self) -> list[str]:
        """The header as normalised column names."""
        return clean_names(self.header)


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a raw CSV field, if any, and unescape doubled quotes."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _count_char(character: str, text: str) -> Column:
    return (octet_length(text) - octet_length(replace(text, lit(character)))).cast(
        "long"
    )


def _escape_separators(separators: Iterable[str]) -> str:
    return "".join(rf"\x{{{ord(separator):x}}}" for separator in separators)


def _strip_quoted_values(text: str, separators: Iterable[str] = SEPARATORS) -> Column:
    """Remove the quoted values from a record."""
    return regexp_replace(
        text, f'(?<![^{_escape_separators(separators)}]){_OPEN_QUOTE_PATTERN}"', ""
    )


def _ends_inside_quotes(text: Column, separators: Iterable[str]) -> Column:
    """Return whether a record prefix ends inside a quoted value."""
    escaped = _escape_separators(separators)
    return text.rlike(
        rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^{escaped}]*+[{escaped}])*+{_OPEN_QUOTE_PATTERN}\z'
    )


def _has_text() -> Column:
    return ~col("value").isin("", "\r")


def _decode_latin1(raw_col: str) -> Column:
    return decode(col(raw_col).cast("binary"), "ISO-8859-1")


def _has_unassigned_byte(dialect: Dialect) -> Column:
    """Whether a line rules out Windows-1252, where a file could be taken for that."""
    unassigned = _escape_separators(
        code for code, char in _CP1252_CHAR_MAP.items() if not char
    )
    may_be_cp1252 = (dialect.encoding or dialect.fallback) == WINDOWS_1252
    return lit(may_be_cp1252) & _decode_latin1("value").rlike(f"[{unassigned}]")


def _decode_record(raw_col: str) -> Column:
    """Decode a record's bytes to text and strip any trailing carriage return."""
    codes = "".join(code for code, char in _CP1252_CHAR_MAP.items() if char)
    text = (
        when(col("encoding") == UTF_8, col(raw_col))
        .when(col("encoding") == LATIN_1, _decode_latin1(raw_col))
        .otherwise(
            translate(
                _decode_latin1(raw_col), codes, "".join(_CP1252_CHAR_MAP.values())
            )
        )
    )
    return when(col(raw_col).endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )


def _add_field_pattern(rows: DataFrame) -> DataFrame:
    """Add ``pattern``, a regex for a fully quoted or single-line field and its ``separator``."""
    separator = format_string(r"\x{%x}", F.ascii("separator"))
    template = lit(rf'\G({_OPEN_QUOTE_PATTERN}"|(?!")[^,\n]*+),')
    return rows.withColumn("pattern", replace(template, lit(","), separator))


def _fields(record_col: str) -> Column:
    """Split a record into raw fields, stopping at the first malformed one."""
    return regexp_extract_all(concat(record_col, "separator"), "pattern")


def _is_fully_parsed(record_col: str) -> Column:
    return expr(f"size(fields) > 0 AND array_join(fields, separator) = {record_col}")


def _read_raw_lines(
    spark: SparkSession, path: str, chosen: Column, dialect: Dialect
) -> DataFrame:
    """Read raw lines with their split, an increasing ``line`` ID, ``opens`` and ``stays``."""
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(chosen)
    value = col("value")
    separators = dialect.separators
    has_quote = value.contains('"') & lit(dialect.multiline)
    return lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        (has_quote & _ends_inside_quotes(value, separators)).alias("opens"),
        (~has_quote | _ends_inside_quotes(concat(lit('"'), value), separators)).alias(
            "stays"
        ),
        "value",
    )


def _aggregate_split_stats(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Aggregate the per-split statistics used to resolve quote state and infer file dialects.

    A line with ``opens = stays`` ends in the same quote state regardless of its starting state.
    After the last such line, only the parity of the lines that toggle the state matters.
    """
    stripped = with_computed(lines, bare=_strip_quoted_values("value"))
    separator_counts = [
        _count_char(separator, "bare").cast("double") for separator in SEPARATORS
    ]
    hint_separators = [*SEPARATORS, *dialect.separators]
    is_hint = col("value").isin(
        [
            _SEPARATOR_HINT_PREFIX + sep + end
            for sep in hint_separators
            for end in ("", "\r")
        ]
    )
    hint_line = when(is_hint, col("line"))
    text_line = when(_has_text() & ~is_hint, col("line"))
    splits = stripped.groupBy(*_SPLIT_KEYS).agg(
        F.min("line").alias("first_line"),
        F.max("line").alias("last_line"),
        F.sum(octet_length("value") + 1).alias("n_bytes"),
        count_if("opens").alias("n_opening"),
        expr("min(line) FILTER (WHERE NOT stays) AS closing_line"),
        expr("max(struct(line, opens)) FILTER (WHERE opens = stays) AS settled"),
        expr("collect_list(line) FILTER (WHERE opens AND NOT stays) AS flips"),
        count_if(_has_text()).alias("n_texts"),
        F.min(hint_line).alias("hint_line"),
        min_by("value", hint_line).alias("hint"),
        F.min(text_line).alias("head_line"),
        min_by("value", text_line).alias("head"),
        # Including collect_set makes Spark use hash aggregation, which avoids sorting the lines.
        array_min(collect_set(is_valid_utf8("value"))).alias("is_utf8"),
        count_if(_has_unassigned_byte(dialect)).alias("n_unassigned"),
        array(*[F.sum(count) for count in separator_counts]).alias("sums"),
        array(*[F.sum(count * count) for count in separator_counts]).alias("squares"),
    )
    is_flipped = expr(
        "size(filter(flips, line -> line > nvl(settled.line, -1))) % 2 = 1"
    )
    end_states = {
        "opens": expr("nvl(settled.opens, false)") != is_flipped,
        "stays": expr("nvl(settled.opens, true)") != is_flipped,
    }
    return splits.withColumns(end_states).drop("settled", "flips")


def _add_quote_states(
    rows: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add the ``starts_inside`` and ``ends_inside`` quote states of each line or split."""
    rows = rows.withColumn(
        "n_flips", expr("count_if(opens AND NOT stays)").over(window)
    )
    last_known_state = last(
        expr("if(opens = stays, int(opens) + n_flips, NULL)"), ignorenulls=True
    )
    n_changes = coalesce(
        last_known_state.over(window), initial_state.cast("int")
    ) + col("n_flips")
    rows = rows.withColumn("ends_inside", n_changes % 2 == 1).drop("n_flips")
    starts_inside = coalesce(lag("ends_inside").over(window), initial_state)
    return rows.withColumn("starts_inside", starts_inside)


def _resolve_split_boundaries(splits: DataFrame) -> DataFrame:
    """Flag splits that overlap a multiline value, and set ``fault`` for unclosed quotes.

    ``carried_from`` is the offset of the last preceding split in which any record starts, which is
    where a record that continues into this split began.
    """
    file_window = Window.partitionBy("file").orderBy("start")
    origin_offset = expr(
        "if(NOT starts_inside OR closing_line < last_line, start, NULL)"
    )
    carried_from = F.max(origin_offset).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    quoted_bytes = expr("sum(if(starts_inside AND closing_line IS NULL, n_bytes, 0))")
    exceeds_limit = (
        quoted_bytes.over(Window.partitionBy("file", "carried_from")) > RUNAWAY_BYTES
    )
    error_conditions = {
        "leaves a quote open": col("ends_inside")
        & lead("start").over(file_window).isNull(),
        f"leaves a quote open for over {RUNAWAY_BYTES} bytes": exceeds_limit,
    }
    return (
        _add_quote_states(splits, file_window, lit(False))
        .withColumn("is_tangled", expr("n_opening > 0 OR starts_inside"))
        .withColumn("carried_from", carried_from)
        .withColumn("fault", first_matching_case(error_conditions))
    )


def _mask_file_splits(splits: DataFrame, files: DataFrame) -> DataFrame:
    """Mark the splits of the given files as empty so that downstream steps skip them."""
    flagged = splits.join(
        files.select("file", lit(True).alias("is_out")), "file", "left"
    )
    overrides = {
        "is_tangled": expr("is_tangled AND is_out IS NULL"),
        "n_texts": expr("if(is_out, 0, n_texts)"),
    }
    return flagged.withColumns(overrides).drop("is_out")


def _join_split_metadata(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Join lines to their split's metadata, failing if a line ID is outside the recorded range."""
    is_in_range = expr("line BETWEEN surveyed.first_line AND surveyed.last_line")
    error = expr(
        "raise_error(file || ' changed, or was split anew, while it was being read')"
    )
    metadata = splits.select(
        "split", struct(*splits.drop("split").columns).alias("surveyed")
    )
    # The generator stops later filters from making this an inner join, which drops unmatched lines.
    validated = inline(array(when(is_in_range, col("surveyed")).otherwise(error)))
    return lines.join(metadata, "split", "left").select(*lines.columns, validated)


def _merge_multiline_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Merge the lines of ``is_tangled`` splits into records, each positioned at its first line.

    A record is keyed by the split it starts in and the number of records that start after it in
    that split. This number is zero for a record that crosses the split boundary, so later splits
    can derive its key without reading its first line.
    """
    metadata_exprs = (
        "first_line",
        "last_line",
        "is_tangled",
        "carried_from",
        "starts_inside AS is_entered",
    )
    lines_to_merge = _join_split_metadata(
        lines, splits.selectExpr("split", *metadata_exprs)
    ).filter("is_tangled")
    split_window = Window.partitionBy("split").orderBy("line")
    is_record_start = expr("NOT starts_inside")
    full_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_count, total_count = (
        count_if(is_record_start).over(frame) for frame in (split_window, full_window)
    )
    keyed = materialize(
        _add_quote_states(lines_to_merge, split_window, col("is_entered")).select(
            *_SPLIT_KEYS,
            "line",
            "value",
            expr("starts_inside OR ends_inside AS is_part"),
            when(running_count > 0, col("start"))
            .otherwise(col("carried_from"))
            .alias("home"),
            when(running_count > 0, total_count - running_count)
            .otherwise(0)
            .alias("n_later"),
        )
    )
    parts = sort_array(collect_list(struct("start", "line", "split", "value")))
    merged = (
        keyed.filter("is_part")
        .groupBy("file", "home", "n_later")
        .agg(parts.alias("parts"))
        .selectExpr(
            "file",
            *[f"parts[0].{name} AS {name}" for name in ("start", "split", "line")],
            r"array_join(parts.value, '\n') AS value",
        )
    )
    records = keyed.filter("NOT is_part").select(*merged.columns).union(merged)
    return records.withColumns({"opens": lit(False), "stays": lit(False)})


def _infer_separator() -> Column:
    """Pick the separator whose per-record count outside quotes deviates least from the header's."""
    scores = []
    for i, separator in enumerate(SEPARATORS):
        expected = _count_char(separator, "bare_header")
        # The sum of (count / expected - 1) ** 2 over all records, minus the number of records.
        deviation = get("squares", i) / expected**2 - 2 * get("sums", i) / expected
        score = struct(deviation, -expected, lit(i), lit(separator).alias("separator"))
        scores.append(when(expected > 0, score))
    return coalesce(least(*scores)["separator"], lit(","))


def _infer_file_dialects(splits: DataFrame, dialect: Dialect) -> DataFrame:
    """Infer each non-empty file's dialect and header, and set ``fault`` if the file is invalid."""

    def sum_elementwise(name: str) -> Column:
        return array(*[F.sum(get(name, i)) for i in range(len(SEPARATORS))]).alias(name)

    def first_in_file(name: str) -> Column:
        struct_expr = f"struct(start, {name}_line AS line, {name} AS value)"
        return expr(
            f"min({struct_expr}) FILTER (WHERE {name} IS NOT NULL) AS first_{name}"
        )

    files = (
        splits.filter("n_texts > 0")
        .groupBy("file")
        .agg(
            first_in_file("head"),
            first_in_file("hint"),
            *[F.sum(name).alias(name) for name in ("n_texts", "n_unassigned")],
            F.min("is_utf8").alias("is_utf8"),
            sum_elementwise("sums"),
            sum_elementwise("squares"),
        )
    )
    # A line that looks like a separator hint is treated as data if it comes after the header.
    hint = expr("if(first_hint < first_head, first_hint, NULL)")
    files = files.withColumns({"hint": hint, "head": col("first_head.value")})
    files = files.filter("head IS NOT NULL")
    separator = coalesce(
        substring("hint.value", len(_SEPARATOR_HINT_PREFIX) + 1, 1), _infer_separator()
    )
    encoding = dialect.encoding or when(col("is_utf8"), UTF_8).otherwise(
        dialect.fallback
    )
    with_header = with_computed(
        files.withColumn("encoding", lit(encoding)), header=_decode_record("head")
    )
    with_header = with_computed(
        with_header, bare_header=_strip_quoted_values("header", dialect.separators)
    )
    with_header = with_computed(
        with_header, separator=lit(dialect.separator or separator)
    )
    error_conditions = {
        f"is not valid {UTF_8}": (col("encoding") == UTF_8) & ~col("is_utf8"),
        f"is not valid {WINDOWS_1252}": expr(
            f"encoding = '{WINDOWS_1252}' AND n_unassigned > 0"
        ),
        f"is neither {UTF_8} nor {LATIN_1} text": col("header").contains("\0"),
        "ends its lines without a line feed": col("bare_header").contains("\r"),
        "has a broken header": ~_is_fully_parsed("header"),
    }
    return with_computed(
        _add_field_pattern(with_header), fields=_fields("header")
    ).select(
        "file",
        "separator",
        "encoding",
        expr("n_texts - if(hint IS NULL, 1, 2) AS n_records"),
        transform("fields", unquoted).alias("names"),
        xxhash64("separator", "header").alias("layout"),
        array_compact(array("hint.line", "first_head.line")).alias("head_lines"),
        first_matching_case(error_conditions).alias("fault"),
    )


@dataclass(frozen=True)
class CsvScan:
    """Result of :func:`scan_csv`; ``refused`` has the ``file`` and ``fault`` of rejected files."""

    layouts: Sequence[HeaderLayout]
    refused: DataFrame
    described: DataFrame
    splits: DataFrame
    lines: DataFrame
    stitched: DataFrame | None

    @property
    def headings(self) -> dict[str, str]:
        """Each normalised column name across all files, mapped to its first original spelling."""
        headings = {}
        for layout in self.layouts:
            for name, heading in zip(layout.names, layout.header):
                headings.setdefault(name, heading)
        return headings

    def files(self) -> DataFrame:
        """Return the ``separator``, ``encoding`` and ``n_records`` of each non-empty ``file``."""
        return self.described.select("file", "separator", "encoding", "n_records")

    def require_columns(self, names: Sequence[str]) -> None:
        """Raise a ``SchemaError`` naming a file that is missing any of the given columns."""
        for layout in self.layouts:
            if missing := [name for name in names if name not in layout.names]:
                raise SchemaError(f"{layout.example} lacks the columns {missing}")

    def rows(self, *, exact: bool = False, skip_broken: bool = False) -> DataFrame:
        """Return all records as strings, unioned by normalised column name, with source metadata.

        Empty fields and ``NA`` are read as null; with ``exact``, only an unquoted ``NA`` is.
        Columns missing from a file are also null. A malformed record (see :meth:`broken`) raises an
        error unless ``skip_broken`` is set. ``_file``, ``_start`` and ``_line`` give the record
        order, followed by ``_separator``, ``_encoding`` and the raw ``_record``. Normalised names
        never start with an underscore, so they cannot collide with these columns.
        """
        parsed = self._parsed.filter("fault IS NULL") if skip_broken else self._parsed
        error = "raise_error(concat(file, ' has a broken record: ', left(text, 200)))"
        parsed = with_computed(
            parsed, cells=expr(f"if(fault IS NULL, fields, {error})")
        )

        def get_value(index: int) -> Column:
            field = get("cells", get("positions", index))
            null_tokens = (
                [NULL_TOKEN] if exact else [NULL_TOKEN, f'"{NULL_TOKEN}"', "", '""']
            )
            return when(~field.isin(null_tokens), unquoted(field))

        return parsed.select(
            *[get_value(i).alias(name) for i, name in enumerate(self.headings)],
            *[col(name).alias(f"_{name}") for name in ("file", "start")],
            (col("line") - col("first_line")).alias("_line"),
            *[col(name).alias(f"_{name}") for name in ("separator", "encoding")],
            col("text").alias("_record"),
        )

    def values(self) -> DataFrame:
        """Return :meth:`rows` without the metadata columns."""
        return self.rows().select(*map(quoted, self.headings))

    def broken(self) -> DataFrame:
        """Return the ``file``, ``fault`` and full ``record`` text of each malformed record.

        The fault is ``quoting``, ``too_few_fields`` or ``too_many_fields``. A record with an
        unclosed quote includes all lines up to the next quote.
        """
        return self._parsed.filter("fault IS NOT NULL").selectExpr(
            "file", "fault", "text AS record"
        )

    @cached_property
    def _parsed(self) -> DataFrame:
        dialects = self.described.select("file", "layout", "encoding", "head_lines")
        splits = self.splits.select(
            "file", "split", "first_line", "last_line", "is_tangled"
        )
        split_metadata = materialize(splits.join(dialects, "file", "left").drop("file"))
        records = _join_split_metadata(self.lines, split_metadata).filter(
            "NOT is_tangled"
        )
        if self.stitched is not None:
            records = records.unionByName(self.stitched.join(split_metadata, "split"))
        records = records.filter(
            _has_text() & ~array_contains("head_lines", col("line"))
        )
        parsed = with_computed(
            records.join(self._layout_table(), "layout"), text=_decode_record("value")
        )
        error_conditions = {
            "quoting": ~_is_fully_parsed("text"),
            "too_few_fields": size("fields") < col("width"),
            "too_many_fields": size("fields") > col("width"),
        }
        parsed = with_computed(parsed, fields=_fields("text"))
        return parsed.withColumn("fault", first_matching_case(error_conditions))

    def _layout_table(self) -> DataFrame:
        columns, layout_rows = list(self.headings), []
        for layout in self.layouts:
            index_by_name = {name: i for i, name in enumerate(layout.names)}
            positions = [index_by_name.get(name, -1) for name in columns]
            layout_rows.append(
                (layout.key, layout.separator, len(index_by_name), positions)
            )
        schema = StructType.fromDDL(_LAYOUT_SCHEMA)
        return _add_field_pattern(
            create_literal_df(self.lines.sparkSession, layout_rows, schema)
        )


def _raise_on_invalid_files(files: DataFrame) -> None:
    if first_invalid := files.orderBy("file", "fault").first():
        raise SchemaError(f"{unquote(first_invalid.file)} {first_invalid.fault}")


def scan_csv(
    spark: SparkSession,
    path: str,
    chosen: Column | None = None,
    dialect: Dialect = Dialect(),
    *,
    skip_refused: bool = False,
) -> CsvScan:
    """Scan a CSV file or folder; the ``chosen`` predicate filters files and may use ``_metadata``.

    A file is inferred to be UTF-8 if it is entirely valid UTF-8, and otherwise uses the dialect's
    fallback encoding. Its first non-empty line is either the header or a hint such as ``sep=;``,
    which overrides separator inference. A byte order mark and empty lines are ignored. The files
    must not change until their rows have been read.

    A file that is invalid in its encoding, has an unclosed quote or has no readable header raises a
    ``SchemaError``, so characters are never silently replaced. With ``skip_refused``, the whole
    file is skipped and listed in ``refused`` instead, provided at least one other file is readable.
    """
    dialect.validate()
    lines = _read_raw_lines(
        spark, path, lit(True) if chosen is None else chosen, dialect
    )
    splits = materialize(
        _resolve_split_boundaries(_aggregate_split_stats(lines, dialect))
    )
    unclosed_files = (
        splits.filter("fault IS NOT NULL")
        .groupBy("file")
        .agg(F.max("fault").alias("fault"))
    )
    n_unclosed, has_multiline = splits.selectExpr(
        "count(fault)", "any(is_tangled)"
    ).first()
    if n_unclosed:
        if not skip_refused:
            _raise_on_invalid_files(unclosed_files)
        splits = materialize(_mask_file_splits(splits, unclosed_files))
    merged_records = None
    split_stats = splits.filter("NOT is_tangled")
    if has_multiline:
        merged_records = _merge_multiline_records(lines, splits)
        split_stats = split_stats.unionByName(
            _aggregate_split_stats(merged_records, dialect), allowMissingColumns=True
        )
    file_metadata = materialize(_infer_file_dialects(split_stats, dialect))
    rejected_files = unclosed_files.union(
        file_metadata.filter("fault IS NOT NULL").select("file", "fault")
    )
    # Collapse all rejected files into one row, since each may have a different invalid header.
    header = expr("if(fault IS NULL, struct(layout, separator, names), NULL)")
    distinct_headers = sorted(
        file_metadata.groupBy(header).agg(F.min("file")).collect(), key=itemgetter(1)
    )
    layouts = [
        HeaderLayout(*layout, unquote(file))
        for layout, file in distinct_headers
        if layout
    ]
    if not layouts or (len(layouts) < len(distinct_headers) and not skip_refused):
        _raise_on_invalid_files(rejected_files)
        raise MissingInputError(f"no file to read in {path}")
    return CsvScan(
        layouts,
        rejected_files,
        file_metadata.filter("fault IS NULL"),
        splits,
        lines,
        merged_records,
    )

"""Repair conversation structure at minimum edit cost, and record every edit.

Spark sorts the rows, detects faults and applies the edits. Python receives only two characters per row (role initial
and fault code), from which ``turn_edits`` selects the edits by minimizing a single integer weight.

A conversation too large for one task is split into parts. Each part is reduced to its shortest paths between states,
which determine the states at the part boundaries. The parts are then repaired in parallel, with the same result as
repairing the unsplit conversation.
"""

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    asc,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    floor,
    get,
    greatest,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.functions.parsing import evaluate_once
from tillhouse.llm.cheapest_paths import Edge
from tillhouse.llm.tables import read_conversations, sanitized_text
from tillhouse.llm.turn_edits import (
    BLANK,
    CLOSED,
    DUPLICATE,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    TurnEditor,
)
from tillhouse.operators.joins import LookupTable, lookup
from tillhouse.operators.running import with_preceding_aggregates
from tillhouse.sources.scratch import materialize

PART_ROWS = 1024

# Each multiple of this many text bytes counts as an extra row, so parts are also bounded in bytes.
_ROW_BYTES = 4096
_FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_WHITESPACE = " \t\n\x0b\x0c\r"
_PART_KEYS = ["conversation", "part"]


def _make_row_udf(
    func: Callable[..., object], result_type: str, *, remember: bool = False
) -> Callable[..., Column]:
    """Wrap a row-wise Python function as an Arrow UDF. If ``remember`` is set, memoize it within each batch."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        row_func = cache(func) if remember else func
        return pa.array(
            list(map(row_func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return arrow_udf(apply, spark_type)


def _aggregate_parts(rows: DataFrame) -> DataFrame:
    """Collect each part's sorted ``rows`` and its ``shape``, a string of role initials and fault codes.

    Input rows need a ``part`` and a ``seen`` flag marking duplicates of a row in an earlier part.
    """
    occurrence = row_number().over(
        Window.partitionBy(*_PART_KEYS, "role", "text").orderBy("turn")
    )
    last_char = rtrim("text", lit(_WHITESPACE)).substr(-1, 1)
    initial = col("role").substr(1, 1)
    fault = (
        when(last_char == "", BLANK)
        .when(col("seen") | (col("copy") > 1), DUPLICATE)
        .when(last_char.isin(".", "!", "?"), SOUND)
        .otherwise(TRUNCATED)
    )
    flagged = rows.repartition(*_PART_KEYS).withColumn("copy", occurrence)
    flagged = flagged.withColumns(
        {"initial": when(initial.isin(*"sua"), initial).otherwise("?"), "fault": fault}
    )
    sorted_rows = sort_array(
        collect_list(struct("turn", "role", "text", "copy", "initial", "fault"))
    )
    shape = array_join(
        transform("rows", lambda row: concat(row.initial, row.fault)), ""
    )
    return (
        flagged.groupBy(_PART_KEYS)
        .agg(sorted_rows.alias("rows"))
        .withColumn("shape", shape)
    )


def _split_into_parts(rows: DataFrame, part_rows: int) -> DataFrame:
    """Add ``part`` and ``seen`` to the rows of long conversations, using ranges and aggregates to scale to any size."""
    numbered = materialize(rows.withColumn("arrival", monotonically_increasing_id()))
    order = [asc(name) for name in ("turn", "role", "text", "arrival")]
    with_offsets = with_preceding_aggregates(
        numbered, ["conversation"], order, sums={"before": col("places")}
    )
    part = call_function("div", col("before"), lit(part_rows))
    dedup_keys = ["conversation", "role", "digest"]
    with_parts = materialize(
        with_offsets.select(
            *rows.columns, part.alias("part"), sha2("text", 256).alias("digest")
        )
    )
    occurrences = with_parts.groupBy(dedup_keys).agg(
        F.min("part").alias("first_part"), count("*").alias("copies")
    )
    joined = lookup(
        with_parts,
        occurrences.where(col("copies") > 1),
        dedup_keys,
        weight=col("copies"),
    )
    return joined.withColumn("seen", (col("first_part") < col("part")).eqNullSafe(True))


def _with_boundary_states(parts: DataFrame, editor: TurnEditor) -> DataFrame:
    """Add each part's ``source`` and ``target`` state. Routing holds only sixteen edges per part, not its rows."""

    def find_route(layers: list[list[dict]]) -> list[int]:
        return editor.route([[Edge(**edge) for edge in layer] for layer in layers])

    edges_udf = _make_row_udf(
        editor.crossings,
        "array<struct<source: int, target: int, cost: long, label: string>>",
    )
    part_edges = parts.select(
        "conversation", struct("part", edges_udf("shape").alias("edges")).alias("layer")
    )
    layers = part_edges.groupBy("conversation").agg(
        sort_array(collect_list("layer")).alias("layers")
    )
    states = col("states")
    boundaries = transform(
        "layers", lambda layer, i: struct(layer.part, states[i], states[i + 1])
    )
    routes = layers.withColumn(
        "states", _make_row_udf(find_route, "array<int>")("layers.edges")
    )
    return parts.join(
        routes.select(
            "conversation", inline(boundaries).alias("part", "source", "target")
        ),
        _PART_KEYS,
    )


def _is_invalid_transition(initial: Column, next_initial: Column) -> Column:
    return (~concat(initial, next_initial).isin(*_VALID_ROLE_TRANSITIONS)).eqNullSafe(
        True
    )


def _count_missing_turns(turn: Column, next_turn: Column) -> Column:
    return greatest(next_turn - turn - 1, lit(0))


def _repair_parts(parts: DataFrame, editor: TurnEditor) -> DataFrame:
    rows = col("rows")

    def sum_adjacent_pairs(
        metric: Callable[[Column, Column], Column], field: str
    ) -> Column:
        values = transform(
            rows,
            lambda row, i: metric(row[field], get(rows, i + 1)[field]).cast("long"),
        )
        return aggregate(
            values, lit(0).cast("long"), lambda total, value: total + value
        )

    def count_faults(fault: str) -> Column:
        return F.size(F.filter(rows, lambda row: row.fault == fault)).cast("long")

    def get_boundary_row(index: int) -> Column:
        return struct(
            *(element_at(rows, index)[name].alias(name) for name in ("turn", "initial"))
        )

    def apply_edit(edit: Column) -> Column:
        row = get(rows, edit.row)
        role = coalesce(edit.role, row.role)
        text = coalesce(row.text, lit(""))
        return struct(
            role.alias("role"), text.alias("text"), row.turn.alias("original_turn")
        )

    result_type = "struct<cost: long, audit: string, turns: array<struct<row: int, role: string>>>"
    repair = _make_row_udf(editor.repair, result_type, remember=True)(
        "shape", "source", "target"
    )
    return parts.withColumn("repair", repair).select(
        "conversation.conv_id",
        "part",
        (col("target") == CLOSED).alias("is_last"),
        transform("repair.turns", apply_edit).alias("turns"),
        "repair.audit",
        "repair.cost",
        *(count_faults(fault).alias(name) for name, fault in _FAULTS.items()),
        sum_adjacent_pairs(_count_missing_turns, "turn").alias("gaps"),
        sum_adjacent_pairs(_is_invalid_transition, "initial").alias("illegal"),
        get_boundary_row(1).alias("first_row"),
        get_boundary_row(-1).alias("last_row"),
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = PART_ROWS
) -> DataFrame:
    """Make every conversation valid with minimum-cost edits, breaking ties lexicographically by edit initials.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows are sorted by turn
    (nulls first), then role and text. Each row gets the first fault that applies: *blank*, *duplicate* (same role and
    text as an earlier row, including identical rows), or *truncated* (not ending in one of ``.!?``). Blank and
    duplicate rows are deleted. Null roles and texts are treated as empty, roles are identified by their initial, and
    rows with a null id form one conversation.

    Returns one row per ``conv_id`` and ``part``, with its repaired ``turns``, ``audit``, ``cost`` and fault counts.
    Empty input returns no rows. A part holds about ``part_rows`` rows, or fewer if texts are very long; part size does
    not affect the repair. See ``repaired_turns`` and ``repair_report``.
    """
    editor = TurnEditor(costs)
    weight = col("places")
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        coalesce("role", lit("")).alias("role"),
        sanitized_text(),
    ).withColumn("places", 1 + floor(octet_length("text") / _ROW_BYTES))
    sizes = rows.groupBy("conversation").agg(F.sum(weight).alias("places"))
    oversized = LookupTable(
        sizes.where(weight > part_rows), ["conversation"], weight, count=count("*")
    )

    single_part_rows = oversized.lacking(rows) if oversized.measured["count"] else rows
    # Spark would constant-fold a plain literal out of some keys but not others, shuffling the texts three times.
    parts = _aggregate_parts(
        single_part_rows.withColumns(
            {"part": evaluate_once(lit(0).cast("long")), "seen": lit(False)}
        )
    )
    parts = parts.withColumns({"source": lit(START), "target": lit(CLOSED)})
    if oversized.measured["count"]:
        parts = parts.unionByName(
            _with_boundary_states(
                materialize(
                    _aggregate_parts(
                        _split_into_parts(oversized.holding(rows), part_rows)
                    )
                ),
                editor,
            )
        )
    return _repair_parts(parts, editor)


def repaired_turns(parts: DataFrame) -> DataFrame:
    """Return one row per repaired turn, numbered from 0. Inserted turns have empty text and null ``original_turn``."""
    parts = materialize(
        parts.select("conv_id", "part", "turns", F.size("turns").alias("size"))
    )
    size = col("size")
    join_key = struct("conv_id", "part").alias("key")
    offset = F.sum(size).over(Window.partitionBy("conv_id").orderBy("part")) - size
    offsets = parts.select(join_key, offset.alias("earlier")).where(col("earlier") > 0)
    with_offsets = lookup(
        parts.select(join_key, "turns"), offsets, ["key"], weight=lit(1)
    )
    rows = with_offsets.select(
        "key.conv_id", "earlier", posexplode("turns").alias("at", "row")
    )
    return rows.select(
        "conv_id", (coalesce("earlier", lit(0)) + col("at")).alias("turn"), "row.*"
    )


def _digest_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's sorted parts incrementally, since per-part SHA-256 digests cannot be combined."""
    parts = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
    for _, conversation_parts in groupby(
        parts, lambda part: part["conv_id"][0].as_py()
    ):
        digest = sha256()
        for i, part in enumerate(conversation_parts):
            digest.update(b"\n" * (i > 0) + part["transcript"][0].as_py())
        yield part.select(["conv_id"]).append_column(
            "digest", pa.array([digest.hexdigest()])
        )


def repair_report(parts: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Return one row per conversation with its fault counts, ``cost``, ``audit`` and ``repaired_sha256``.

    ``gaps`` counts missing turn numbers between the first and last, and ``illegal`` counts invalid role transitions
    between adjacent rows. The digest covers the repaired ``role:text`` lines. A ``conv_id`` in ``expected`` that has no
    rows is still reported, with zero counts, an empty audit and the digest of the empty string.
    """
    is_unsplit = (col("part") == 0) & col("is_last")
    transcript = array_join(
        transform("turns", lambda turn: concat_ws(":", turn.role, turn.text)), "\n"
    )
    text_cols = {
        "digest": when(is_unsplit, sha2(transcript, 256)),
        "transcript": when(~is_unsplit, transcript),
    }
    parts = materialize(parts.withColumns(text_cols).drop("turns"))
    transcripts = parts.where(col("transcript") != "").select(
        "conv_id", "part", col("transcript").cast("binary")
    )
    sorted_transcripts = transcripts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    digests = sorted_transcripts.mapInArrow(
        _digest_in_order, parts.select("conv_id", "digest").schema
    )

    prev_row = lag("last_row").over(Window.partitionBy("conv_id").orderBy("part"))
    first_row = col("first_row")
    counts_with_boundaries = {
        "gaps": col("gaps") + _count_missing_turns(prev_row.turn, first_row.turn),
        "illegal": col("illegal")
        + _is_invalid_transition(prev_row.initial, first_row.initial).cast("long"),
    }
    metrics = (
        parts.drop("transcript")
        .withColumns(counts_with_boundaries)
        .unionByName(digests, allowMissingColumns=True)
    )
    if expected is not None:
        metrics = metrics.unionByName(
            expected.select("conv_id").distinct(), allowMissingColumns=True
        )
    return metrics.groupBy("conv_id").agg(
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("gaps", *_FAULTS, "illegal", "cost")
        ),
        array_join(
            sort_array(collect_list(struct("part", "audit")))["audit"], ""
        ).alias("audit"),
        coalesce(F.max("digest"), sha2(lit(""), 256)).alias("repaired_sha256"),
    )


def run_repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite every conversation so that its roles alternate, without blank or duplicate turns."""
    return repaired_turns(repair_conversations(read_conversations(spark, data_dir)))

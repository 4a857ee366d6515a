"""Retry annotation in global file order without a single-partition window.

"Previous" is the previous row of the whole table in ``row_id`` order, which a
plain ``Window.orderBy("row_id")`` would compute in one task.  Instead rows are
cut into blocks of consecutive ``row_id`` values:

1. Inside a block, ``lag`` and running maxima come from a window partitioned
   by block, so each block is one task.
   The rows are written with these, so that they are shuffled and sorted only once.
2. Each block contributes one summary row: its first and last row, its row count,
   its latest chain start and switch.  One pass over the summary settles what every
   block inherits from the blocks before it.  The summary has at most ``max_blocks``
   rows, so the unpartitioned window over it stays bounded regardless of the table
   size.  It is small beside the rows and is joined back on the block number.
3. The inherited value fills in where the in-block window has nothing.

Since ``row_id`` is unique, a block never holds more than ``block_rows`` rows,
whatever the skew of payment keys.  The same code continues a sequence across
micro-batches when given the state left by the previous batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.schema import RETRY_KEY
from routewise.session import job_dir

DEFAULT_MIN_BLOCK_ROWS = 1 << 16
DEFAULT_MAX_BLOCKS = 1_000_000

# Columns of the previous row that the annotations need.
PREVIOUS_FIELDS = ["row_id", "tmsp", "PSP", *RETRY_KEY]
# Columns that the annotations add.
SEQUENCE_FIELDS = [
    "pos", "prev_row_id", "prev_psp", "timedelta", "is_retry", "switch_step", "chain_id", "retry_count", "switch_sticky",
]
_FIELD_TYPES = {
    "row_id": "bigint",
    "tmsp": "timestamp_ntz",
    "PSP": "string",
    "country": "string",
    "amount": "double",
    "three_d_secured": "int",
    "card": "string",
}


@dataclass(frozen=True)
class Blocks:
    """Block width in ``row_id`` units and an upper bound on the number of blocks."""

    rows: int
    count: int


def choose_blocks(
    attempts: DataFrame,
    max_blocks: int = DEFAULT_MAX_BLOCKS,
    min_block_rows: int = DEFAULT_MIN_BLOCK_ROWS,
) -> Blocks:
    """Blocks so that there are at most ``max_blocks`` of them.

    Reads only the ``row_id`` column of the given (raw) table.
    """
    lo, hi = attempts.agg(F.min("row_id"), F.max("row_id")).first()
    if lo is None:
        return Blocks(min_block_rows, 1)
    span = int(hi) - int(lo) + 1
    width = max(min_block_rows, -(-span // max_blocks))
    return Blocks(width, int(hi) // width - int(lo) // width + 1)


@dataclass(frozen=True)
class SequenceState:
    """What the next batch of a sequence inherits from all rows before it."""

    rows: int = 0
    last: dict | None = None  # PREVIOUS_FIELDS of the last row; tmsp as ISO text
    chain_id: int | None = None
    chain_pos: int | None = None
    last_switch: int | None = None


def _state_struct(state: SequenceState) -> Column:
    """The last row before the batch, or null."""
    last = state.last or {}
    row = F.struct(*[F.lit(last.get(f)).cast(_FIELD_TYPES[f]).alias(f) for f in PREVIOUS_FIELDS])
    return F.when(F.lit(state.last is not None), row)


def annotate_sequence(
    rows: DataFrame,
    block_rows: int | Blocks = DEFAULT_MIN_BLOCK_ROWS,
    state: SequenceState | None = None,
) -> DataFrame:
    """Adds the file-order annotations to usable, deduplicated attempts.

    New columns: ``pos`` (0-based position in row_id order), ``prev_row_id``,
    ``prev_psp``, ``timedelta`` (whole seconds since the previous row, truncated
    toward zero, 0 on the first row), ``is_retry``, ``switch_step``,
    ``chain_id`` (row_id of the chain's first row), ``retry_count`` and
    ``switch_sticky``.
    """
    if isinstance(block_rows, Blocks):
        block_rows = block_rows.rows
    state = state or SequenceState()
    blk = F.expr(f"(row_id - pmod(row_id, {int(block_rows)})) div {int(block_rows)}")
    row = {f: F.col(f) for f in PREVIOUS_FIELDS}
    snap = F.struct(*PREVIOUS_FIELDS)
    in_block = Window.partitionBy("_blk").orderBy("row_id")

    # Inside blocks: the previous row, and the latest chain start and switch after the first row.
    # Single columns, since a struct of them would be shuffled beside them.
    prev = {f: F.col(f"_prev_{f}") for f in PREVIOUS_FIELDS}
    lags = {f"_prev_{f}": F.lag(f).over(in_block) for f in PREVIOUS_FIELDS}
    # Rows in file order resemble their neighbours, so sorted rows are shuffled in fewer bytes.
    inner = rows.sortWithinPartitions("row_id").withColumn("_blk", blk).withColumns(
        {**lags, "_rn": F.row_number().over(in_block), "_ends": F.lead("row_id").over(in_block).isNull()}
    )
    retry, switch = _compared(row, prev)
    inner = inner.withColumns(
        {
            **_beside(prev),
            "is_retry": retry,
            "switch_step": switch,
            "_start": F.when(prev["row_id"].isNotNull() & ~retry, F.struct("row_id", "_rn")),
            "_switch": F.when(switch, F.col("row_id")),
        }
    ).drop(*lags)
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = inner.withColumns({"_start": F.max("_start").over(running), "_switch": F.max("_switch").over(running)})
    folder = job_dir(rows.sparkSession, "sequence")
    # Distances to other rows are small numbers, which take less space than the rows' ids.
    ids = {"prev_row_id": F.col("prev_row_id"), "_switch": F.col("_switch"), "_start_id": F.col("_start.row_id"), "_start_rn": F.col("_start._rn")}
    base = {name: F.col("_rn" if name == "_start_rn" else "row_id") for name in ids}
    latest.withColumns({name: base[name] - value for name, value in ids.items()}).drop("_start").write.parquet(folder)
    latest = rows.sparkSession.read.parquet(folder).withColumns({name: base[name] - F.col(name) for name in ids})
    start = F.when(F.col("_start_id").isNotNull(), F.struct(F.col("_start_id").alias("row_id"), F.col("_start_rn").alias("_rn")))
    latest = latest.withColumn("_start", start)

    # A block's last row has its row count, latest start and latest switch.
    summary = latest.where((F.col("_rn") == 1) | F.col("_ends")).groupBy("_blk").agg(
        F.min_by(snap, "row_id").alias("_first"),
        F.max_by(snap, "row_id").alias("_last"),
        F.max("_rn").cast("long").alias("_n"),
        F.max("_start").alias("_start"),
        F.max("_switch").alias("_switch"),
    )
    joined = latest.join(F.broadcast(_inherited(summary, state)), "_blk")

    # The first row of a block follows the last one of the blocks before.
    first = F.col("_rn") == 1
    retry, switch = _compared(row, F.col("_before"))
    across = {**_beside(F.col("_before")), "is_retry": retry, "switch_step": switch}
    chain_pos = F.coalesce(F.col("_offset") + F.col("_start._rn") - 1, "_chain_pos")
    return joined.withColumns(
        {
            "pos": F.col("_offset") + F.col("_rn") - 1,
            **{name: F.when(first, value).otherwise(F.col(name)) for name, value in across.items()},
            "chain_id": F.coalesce("_start.row_id", "_chain_id"),
            "retry_count": (F.col("_offset") + F.col("_rn") - 1 - chain_pos).cast("long"),
            "switch_sticky": F.coalesce(
                F.coalesce("_switch", "_last_switch") >= F.coalesce("_start.row_id", "_chain_id"), F.lit(False)
            ),
        }
    ).select(*rows.columns, *SEQUENCE_FIELDS)


def _beside(prev: Column | dict[str, Column]) -> dict[str, Column]:
    """What a row says about the one before it."""
    gap = F.timestamp_diff("SECOND", prev["tmsp"], F.col("tmsp"))
    return {"prev_row_id": prev["row_id"], "prev_psp": prev["PSP"], "timedelta": F.coalesce(gap, F.lit(0)).cast("long")}


def _compared(row: Column | dict[str, Column], prev: Column | dict[str, Column]) -> tuple[Column, Column]:
    """Whether a row repeats the payment key of the one before, and whether it also changes the provider."""
    same_key = reduce(lambda a, b: a & b, [row[k] == prev[k] for k in RETRY_KEY])
    retry = F.coalesce(same_key, F.lit(False))
    return retry, retry & F.coalesce(row["PSP"] != prev["PSP"], F.lit(False))


def _inherited(summary: DataFrame, state: SequenceState) -> DataFrame:
    """What each block's rows inherit: the row before the block, and the chain and switch that hold at its first row."""
    by_block = Window.orderBy("_blk")
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)
    blocks = summary.withColumns(
        {
            "_before": F.coalesce(F.lag("_last").over(by_block), _state_struct(state)),
            "_offset": F.coalesce(F.sum("_n").over(before), F.lit(0)) + F.lit(state.rows).cast("long"),
        }
    )
    retry, switch = _compared(F.col("_first"), F.col("_before"))
    blocks = blocks.withColumns(
        {
            "_own_start": F.when(~retry, F.struct(F.col("_first.row_id").alias("row_id"), F.col("_offset").alias("pos"))),
            "_own_switch": F.when(switch, F.col("_first.row_id")),
            "_end_start": F.struct(F.col("_start.row_id").alias("row_id"), (F.col("_offset") + F.col("_start._rn") - 1).alias("pos")),
        }
    )
    # A block's last start is one after its first row, if there is any, or else that row's own.
    ends = F.when(F.col("_start").isNotNull(), F.col("_end_start")).otherwise(F.col("_own_start"))
    blocks = blocks.withColumns({"_end_start": ends, "_end_switch": F.coalesce("_switch", "_own_switch")})
    start = F.coalesce("_own_start", F.max("_end_start").over(before))
    return blocks.select(
        "_blk",
        "_before",
        "_offset",
        F.coalesce(start["row_id"], F.lit(state.chain_id).cast("long")).alias("_chain_id"),
        F.coalesce(start["pos"], F.lit(state.chain_pos).cast("long")).alias("_chain_pos"),
        F.coalesce("_own_switch", F.max("_end_switch").over(before), F.lit(state.last_switch).cast("long")).alias("_last_switch"),
    )


def state_after(annotated: DataFrame, previous: SequenceState | None = None) -> SequenceState:
    """The state a following batch needs, from an annotated batch (one small action)."""
    snap = F.struct(*[F.col(c) for c in PREVIOUS_FIELDS])
    row = annotated.agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(snap, "row_id").alias("last"),
        F.max(F.when(~F.col("is_retry"), F.col("row_id"))).alias("cs"),
        F.max(F.when(~F.col("is_retry"), F.col("pos"))).alias("cp"),
        F.max(F.when(F.col("switch_step"), F.col("row_id"))).alias("sw"),
    ).first()
    prev = previous or SequenceState()
    if row["n"] == 0:
        return prev
    last = row["last"].asDict()
    last["tmsp"] = None if last["tmsp"] is None else last["tmsp"].isoformat(sep=" ")
    return SequenceState(
        rows=prev.rows + row["n"],
        last=last,
        chain_id=row["cs"] if row["cs"] is not None else prev.chain_id,
        chain_pos=row["cp"] if row["cp"] is not None else prev.chain_pos,
        last_switch=row["sw"] if row["sw"] is not None else prev.last_switch,
    )

"""Keep the customer and product tables current as order lines arrive.

Each batch is written with one commit, so a stop mid-batch leaves the state
before it in force, and a rerun or replay of the batch gives the same state.
A batch of the customer table writes only its own rows, which are merged with
the saved ones by key; one of the product table writes the merged state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import incremental as inc
from cartwheel.operators.numbering import exact_quantiles
from cartwheel.session import run_folder
from cartwheel.sources import tables
from cartwheel.sources.sinks import latest_version, read_changes, read_state, version_key, write_changes, write_state

USER_STATE = ["orders", "user_products", "stores"]
PRODUCT_STATE = ("products", "product_users", "order_products", "pairs")


class StateTable:
    """A family of state tables versioned by batch number under ``root``."""

    def __init__(self, root: str, names: tuple[str, ...], batch_state, merge):
        self.root = root
        self.names = names
        self._batch_state = batch_state
        self._merge = merge

    def _read(self, spark: SparkSession, version: str) -> dict[str, DataFrame]:
        return {n: read_state(spark, self.root, version, n) for n in self.names}

    def apply(self, lines: DataFrame, batch: int) -> None:
        """Merge ``lines`` as batch number ``batch`` into the state before it."""
        spark = lines.sparkSession
        fresh = self._batch_state(lines)
        prev = latest_version(spark, self.root, before=version_key(batch))
        old = None if prev is None else self._read(spark, prev)
        merged = self._merge(old, fresh)
        write_state(merged, self.root, version_key(batch))

    def current(self, spark: SparkSession) -> dict[str, DataFrame]:
        v = latest_version(spark, self.root)
        if v is None:
            raise FileNotFoundError(f"no state committed under {self.root}")
        return self._read(spark, v)


class UserState:
    """The customer state under ``root``, kept as a log of changes: what a batch
    writes follows its lines and not the customers so far."""

    def __init__(self, root: str):
        self.root = root

    def apply(self, lines: DataFrame, batch: int) -> None:
        """Add ``lines`` as batch number ``batch``, in place of an earlier attempt at it."""
        write_changes(inc.user_batch_state(lines), self.root, version_key(batch), inc.merge_user_state)

    def current(self, spark: SparkSession) -> dict[str, DataFrame]:
        state = read_changes(spark, self.root, USER_STATE, inc.merge_user_state)
        if state is None:
            raise FileNotFoundError(f"no state committed under {self.root}")
        return state


def user_state(root: str) -> UserState:
    return UserState(root)


def product_state(root: str) -> StateTable:
    return StateTable(root, PRODUCT_STATE, inc.product_batch_state, inc.merge_product_state)


def split_at_median(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """An earlier batch (line_seq up to the store's median) and the rest.

    The medians (one row per store) are computed once and applied as
    literals, so the batches do not re-run the quantile job on every read."""
    med = exact_quantiles(lines, ["store"], "line_seq", {"median": 0.5}).collect()
    cut = F.lit(None).cast("double")
    for r in med:
        cut = F.when(F.col("store") == F.lit(r["store"]), F.lit(float(r["median"]))).otherwise(cut)
    early = lines.filter(F.col("line_seq") <= cut)
    late = lines.filter(F.col("line_seq") > cut)
    return early, late


def user_table_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table kept by merging two batches of lines into saved state."""
    early, late = split_at_median(tables.order_lines(spark, folder))
    state = user_state(f"{run_folder(spark, 'user_state')}")
    state.apply(early, 0)
    state.apply(late, 1)
    return inc.users_from_state(state.current(spark))


def product_table_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The product table kept by merging two batches of lines into saved state."""
    early, late = split_at_median(tables.order_lines(spark, folder))
    state = product_state(f"{run_folder(spark, 'product_state')}")
    state.apply(early, 0)
    state.apply(late, 1)
    return inc.products_from_state(state.current(spark))

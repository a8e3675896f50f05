"""NumPy kernels over Arrow batches for the two daily recurrences window functions cannot express.

Spark builds the series, computes reorder levels, distributes the runs and values the results.
The kernels are vectorised across the runs in a batch, so Python loops over days but never rows.
Stock is stored in hundredths of a unit so that two-decimal levels are represented exactly.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from stockflow.functions.arithmetic import TOLERANCE

UNIT_SCALE = 100
SCALED_TOLERANCE = TOLERANCE * UNIT_SCALE
DAYS_IN_MEMORY = 2_000_000
ROWS_PER_BATCH = 20_000
FLOW_COLUMNS = (
    "stockout_units",
    "on_hand_units",
    "in_transit_units",
    "order_placed_units",
    "received_units",
)


class Runs:
    """Rows with a ``demand`` array, sorted longest first so active runs always form a prefix."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        lengths = batch["demand"].value_lengths().to_numpy()
        sort_indices = np.argsort(-lengths, kind="stable")
        self.rows = batch.take(sort_indices)
        self.lengths = lengths[sort_indices]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.demand = self.rows["demand"].flatten().to_numpy()

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["Runs"]:
        """Split batches into chunks of about ``DAYS_IN_MEMORY`` days."""
        for batch in batches:
            chunk_ids = (
                np.cumsum(batch["demand"].value_lengths().to_numpy()) // DAYS_IN_MEMORY
            )
            _, starts, sizes = np.unique(
                chunk_ids, return_index=True, return_counts=True
            )
            yield from (
                cls(batch.slice(start, size)) for start, size in zip(starts, sizes)
            )

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy(zero_copy_only=False)

    def days(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each day with the indices into ``demand`` of the runs active on that day."""
        active_counts = np.searchsorted(-self.lengths, -np.arange(self.lengths[0]))
        return (
            (day, self.starts[:count] + day) for day, count in enumerate(active_counts)
        )


def simulate_policy(runs: Runs) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, ...]]]:
    """Simulate an (s, S) policy with lost sales and at most one open order.

    Yields each day's indices into ``runs.demand`` and its values for ``FLOW_COLUMNS``.
    """
    levels = runs.rows["levels"]
    level_runs = levels.value_parent_indices().to_numpy()
    level_days, scheduled_points, scheduled_up_to = (
        levels.flatten().field(name).to_numpy()
        for name in ("day", "reorder_point", "order_up_to_level")
    )
    revision_days = set(np.unique(level_days))
    reorder_point, order_up_to = np.zeros((2, len(runs.lengths)))
    stock, on_order, due_day = map(
        runs.column, ("opening_stock", "opening_order", "opening_due")
    )
    lead_time = runs.column("delivery_days")
    whole_units = runs.column("whole_units")
    for day, indices in runs.days():
        if day in revision_days:
            mask = level_days == day
            reorder_point[level_runs[mask]], order_up_to[level_runs[mask]] = (
                scheduled_points[mask],
                scheduled_up_to[mask],
            )
        n = len(indices)
        received = on_order[:n] * (due_day[:n] == day)
        balance = stock[:n] + received - runs.demand[indices] * float(UNIT_SCALE)
        balance[np.abs(balance) <= SCALED_TOLERANCE] = 0
        stock = np.maximum(balance, 0)
        deficit = order_up_to[:n] - stock
        in_transit = on_order[:n] - received
        should_order = (
            (in_transit == 0)
            & (stock <= reorder_point[:n] + SCALED_TOLERANCE)
            & (deficit > SCALED_TOLERANCE)
        )
        rounded_up = np.ceil((deficit - SCALED_TOLERANCE) / UNIT_SCALE) * UNIT_SCALE
        ordered = should_order * np.where(whole_units[:n], rounded_up, deficit)
        on_order = in_transit + ordered
        due_day = np.where(should_order, day + lead_time[:n], due_day[:n])
        yield indices, (stock - balance, stock, on_order, ordered, received)


def daily_flows(
    batches: Iterable[pa.RecordBatch],
    carried: Sequence[str],
    recent_window: int,
    every_day: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run and day, with the mean demand over the last ``recent_window`` days.

    If ``every_day`` is false, only stockout days and the last day of each run are emitted.
    """
    for runs in Runs.of(batches):
        yield from _simulate_daily_batches(runs, carried, recent_window, every_day)


def run_totals(
    batches: Iterable[pa.RecordBatch], carried: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one row of totals per run, so parameter sweeps never materialise daily rows."""
    for runs in Runs.of(batches):
        sums = np.zeros((4, len(runs.lengths)))
        for indices, (lost, stock, _, ordered, _) in simulate_policy(runs):
            sums[:, : len(indices)] += (lost, lost > 0, ordered > 0, stock)
        yield _append_columns(
            runs.rows.select(carried),
            demand_units=np.add.reduceat(runs.demand, runs.starts, dtype=np.int64),
            lost_units=sums[0] / UNIT_SCALE,
            stockout_days=sums[1].astype(np.int64),
            order_count=sums[2].astype(np.int64),
            mean_stock=sums[3] / UNIT_SCALE / runs.lengths,
        )


def smoothing_trials(
    batches: Iterable[pa.RecordBatch], carried: Sequence[str], weights: Sequence[float]
) -> Iterator[pa.RecordBatch]:
    """Yield the final exponential smoothing level and sum of squared errors per series and weight."""
    weights = np.asarray(weights)
    for runs in Runs.of(batches):
        levels = np.repeat(runs.column("opening_level")[:, None], len(weights), axis=1)
        squared_errors = np.zeros_like(levels)
        for _, indices in runs.days():
            error = runs.demand[indices, None] - levels[: len(indices)]
            squared_errors[: len(indices)] += error * error
            levels[: len(indices)] += weights * error
        offsets = np.arange(0, levels.size + 1, len(weights), dtype=np.int32)
        yield _append_columns(
            runs.rows.select(carried),
            levels=pa.ListArray.from_arrays(offsets, levels.ravel()),
            squared_errors=pa.ListArray.from_arrays(offsets, squared_errors.ravel()),
        )


def _simulate_daily_batches(
    runs: Runs, carried: Sequence[str], recent_window: int, every_day: bool
) -> Iterator[pa.RecordBatch]:
    """Simulate all runs at once, then build the much wider output rows one batch at a time."""
    flows = np.empty((len(FLOW_COLUMNS), len(runs.demand)))
    for day_indices, day_flows in simulate_policy(runs):
        flows[:, day_indices] = day_flows
    output_mask = (flows[0] > 0) | every_day
    output_mask[runs.starts + runs.lengths - 1] = True
    cumulative_demand = np.zeros(len(runs.demand) + 1, np.int64)
    np.cumsum(runs.demand, out=cumulative_demand[1:])
    for batch_start in range(0, len(output_mask), ROWS_PER_BATCH):
        indices = batch_start + np.flatnonzero(
            output_mask[batch_start : batch_start + ROWS_PER_BATCH]
        )
        run_indices = np.searchsorted(runs.starts, indices, side="right") - 1
        day = indices - runs.starts[run_indices]
        window_days = np.minimum(day + 1, recent_window)
        yield _append_columns(
            runs.rows.select(carried).take(run_indices),
            day=day.astype(np.int32),
            demand_units=runs.demand[indices],
            recent_demand=(
                cumulative_demand[indices + 1]
                - cumulative_demand[indices + 1 - window_days]
            )
            / window_days,
            **dict(zip(FLOW_COLUMNS, flows.take(indices, axis=1) / UNIT_SCALE)),
        )


def _append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


# Pickle this module by value so executors need only NumPy and PyArrow, not the stockflow package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

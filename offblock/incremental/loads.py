"""Apply named loads to a table store exactly once."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from offblock.sources.scratch import scratch_scope
from offblock.sources.store import TableStore, Transaction

log = logging.getLogger(__name__)

# Commits track only the most recent loads. Merges are idempotent, so replaying an older load only costs time.
_MAX_TRACKED_LOADS = 1_000


def apply_load_once(
    store: TableStore, table: str, load_id: str, merge_fn: Callable[[Transaction], None]
) -> None:
    """Run the merge and mark the load as applied in the same commit. Skip loads that were already applied.

    A failure before the commit leaves the store unchanged, and the next call retries the load.
    """
    metadata_key = f"loads:{table}"
    applied_loads = store.notes.get(metadata_key, [])
    if load_id in applied_loads:
        log.info("%s: load %s was applied before", table, load_id)
        return
    with scratch_scope(store.spark), store.transaction() as tables:
        merge_fn(tables)
        tables.notes[metadata_key] = [*applied_loads, load_id][-_MAX_TRACKED_LOADS:]
    log.info("%s: applied load %s", table, load_id)


def build_load_predicates(df: DataFrame, id_col: str, num_loads: int) -> list[str]:
    """Build SQL predicates that split ``df`` into roughly equal loads by an ID that increases in load order."""
    if num_loads == 1:
        return ["true"]
    quantiles = ", ".join(str(i / num_loads) for i in range(1, num_loads))
    bounds = df.selectExpr(
        f"percentile_approx({id_col}, array({quantiles}), 100)"
    ).first()[0] or [0] * (num_loads - 1)
    middle_predicates = [
        f"{id_col} > {low} AND {id_col} <= {high}"
        for low, high in itertools.pairwise(bounds)
    ]
    return [f"{id_col} <= {bounds[0]}", *middle_predicates, f"{id_col} > {bounds[-1]}"]

"""Incremental refresh of the stored clean trips, keyed by trip id.

A refresh deletes every stored row whose trip id the new run produces and
inserts the new run's rows; stored rows the new run no longer produces (a
trip reversed by a later file, for instance) are kept. Every trip id lives in
one (service, pickup month) partition, so only partitions the new run touches
are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripyard.plans.models import TRIP_PARTITIONS, with_pickup_month
from tripyard.schemas import CLEAN_NAMES
from tripyard.sources.releases import TableStore


def refresh_clean_trips(store: TableStore, new_run: DataFrame, gather: bool = True) -> DataFrame:
    """Merge a new clean-trips run into the stored clean trips; return them as stored.

    The first run creates the table. Repeating a merge with the same rows
    leaves the table unchanged. Without `gather`, the run's rows are written by
    the tasks that have them, as is right for TripModels.clean_trips_by_month.
    """
    with store.release() as release:
        release.merge("clean_trips", with_pickup_month(new_run.select(*CLEAN_NAMES)), ["trip_id"], TRIP_PARTITIONS,
                      gather)
    return store.read("clean_trips").select(*CLEAN_NAMES)

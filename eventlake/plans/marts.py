"""The marts layer of a warehouse.

Selecting the current events is the expensive step in building a mart, so it runs once and the result
is materialized as typed Parquet. Each mart then reads only the columns it needs.
"""

from functools import partial

from eventlake.analytics import (
    casualties,
    estimates,
    maps,
    regions,
    storms,
    tornadoes,
    trends,
)
from eventlake.datasets import DETAILS, FATALITIES, LOCATIONS
from eventlake.models.events import EVENTS, get_current_events
from eventlake.models.fatalities import get_current_fatalities, fatality_facts
from eventlake.models.marts import mart_properties
from eventlake.storage.store import Draft
from eventlake.tasks import run_concurrently

# Mart name -> (grain, builder function, *input names).
MARTS = {
    "fct_fatalities": ("fatality", fatality_facts, "fatalities", "events"),
    "fatality_demographics": (
        "type, age band, sex",
        casualties.demographics,
        "fatalities",
        "events",
    ),
    "region_rollup": ("level, state, year, type", regions.roll_up, "events"),
    "costliest_events": ("state, position", regions.costliest, "events"),
    "county_map_totals": ("area, decade", maps.county_totals, "events"),
    "map_grid_pyramid": ("zoom, cell", maps.grid_pyramid, "events"),
    "state_monthly_trend": ("state, month", trends.monthly_series, "events"),
    "seasonality_matrix": ("state, type", trends.seasonality, "events"),
    "episode_summary": ("episode", storms.episodes, "events"),
    "tornado_paths": ("tornado", tornadoes.whole_paths, "events"),
    "event_tracks": ("event", maps.tracks, LOCATIONS.base_table),
    "id_sketches": ("state, year", estimates.id_sketches, DETAILS.base_table),
}


def write_marts(draft: Draft) -> list[str]:
    """Write the current events table and all marts from the draft's base tables, and return their names."""
    properties = {
        "layer": "intermediate",
        "grain": "event",
        "built_from": [DETAILS.base_table],
    }
    draft.write(EVENTS, get_current_events(draft.read(DETAILS.base_table)), properties)
    base_table_by_input = {
        "events": DETAILS.base_table,
        "fatalities": FATALITIES.base_table,
    }
    input_dfs = {
        "events": draft.read(EVENTS),
        "fatalities": get_current_fatalities(draft.read(FATALITIES.base_table)),
        **{
            dataset.base_table: draft.read(dataset.base_table)
            for dataset in (DETAILS, LOCATIONS)
        },
    }

    def write_mart(name: str) -> None:
        grain, build_mart, *sources = MARTS[name]
        built_from = (base_table_by_input.get(source, source) for source in sources)
        draft.write(
            name,
            build_mart(*(input_dfs[source] for source in sources)),
            mart_properties(grain, built_from),
        )

    run_concurrently(draft.store.spark, *(partial(write_mart, name) for name in MARTS))
    return [EVENTS, *MARTS]

"""Builds a small store of synthetic edge-case data for the tests."""

import json
from datetime import datetime, timedelta

import numpy as np

from eigentide.sources import tables
from tests.support import NOON, write_table

NAN, INF = float("nan"), float("inf")
START_TS = 1_719_700_000_000
HOUR_MS = 3_600_000
INT64_MAX = 2**63 - 1
ARRIVAL_TIME = datetime(2024, 6, 30)


class _StoreBuilder:
    def __init__(self):
        self.random = np.random.default_rng(7)
        self.writes, self.items, self.lists = [], {}, {}

    def signals(self, n_rows, n_cols, noise=0.3):
        sources = self.random.normal(size=(n_rows, 2)) * [3, 1]
        mixed = sources @ self.random.normal(
            size=(2, n_cols)
        ) + noise * self.random.normal(size=(n_rows, n_cols))
        return mixed + self.random.normal(size=n_cols) * 10

    def run(self, name, matrix, start=START_TS, period=1000, declared=None, times=None):
        """Add one series per matrix column, along with its metadata, and register them as the list ``name``."""
        times = times or [start + period * row for row in range(len(matrix))]
        time_metadata = {
            "start_date": str(times[0]),
            "end_date": str(times[-1]),
            "qual_ref_period": str(period),
        }
        self.lists[name] = [f"{name}{column}" for column in range(matrix.shape[1])]
        for column, tsuid in enumerate(self.lists[name]):
            self.writes += [
                (tsuid, ts, value)
                for ts, value in zip(times, matrix[:, column].tolist())
            ]
            for key, value in {
                **time_metadata,
                "metric": f"m{column}",
                **(declared or {}),
            }.items():
                self.items[tsuid, key] = value
        return times


def _build_series():
    builder = _StoreBuilder()
    builder.run("plant", builder.signals(40, 7))
    builder.lists["plant_wide"] = builder.lists["plant"]
    builder.items["plant1", "qual_ref_period"] = " 10e2 "
    builder.items["plant2", "qual_ref_period"] = "1000.7"
    builder.writes += [
        (tsuid, START_TS + offset, 1.0)
        for tsuid in builder.lists["plant"]
        for offset in (-5000, 137)
    ]

    long_matrix = builder.signals(330, 4)
    long_matrix[[20, 150, 300], [0, 2, 3]] += [9, 14, -7]
    times = builder.run("long", long_matrix, start=-100 * HOUR_MS, period=HOUR_MS)
    builder.writes += [("long0", times[5], float(i)) for i in range(150)]
    builder.writes += [
        ("long1", times[row], invalid)
        for row, invalid in ((7, None), (8, NAN), (9, INF), (329, None))
    ]
    builder.writes += [("long2", times[row], -INF) for row in range(40, 50)]
    builder.writes += [("long3", times[60], None), ("long3", times[60], 2.5)]
    builder.writes += [
        (f"long{i}", 500 * HOUR_MS + step, 1.0 + step * i)
        for i in range(4)
        for step in range(3)
    ]
    builder.writes.append(("long2", 500 * HOUR_MS, None))

    builder.run("twin", builder.signals(45, 4), start=START_TS + 9 * HOUR_MS)
    builder.run("offset", builder.signals(35, 4) + [1e9, 0, -1e6, 0])
    builder.run("flatcol", np.column_stack([builder.signals(36, 3), np.full(36, 0.1)]))
    builder.writes += [
        ("flatcol3", START_TS + 2000, None),
        ("flatcol0", START_TS + 9000, NAN),
    ]
    builder.run("flat", np.full((12, 3), 0.1))
    builder.run("single", builder.signals(1, 3))
    builder.run("pair", builder.signals(2, 4))
    builder.run("squat", builder.signals(6, 20))
    builder.run("broad", builder.signals(60, 45, noise=2))
    builder.run(
        "tight",
        builder.signals(30, 1) * [1, -2, 5]
        + 0.01 * builder.random.normal(size=(30, 3)),
    )
    builder.run("still", builder.signals(12, 4), declared={"qual_ref_period": "0"})
    builder.run(
        "endless",
        builder.signals(12, 4),
        declared={"start_date": str(-INT64_MAX), "end_date": str(INT64_MAX)},
    )
    builder.run("glacial", builder.signals(12, 4), declared={"qual_ref_period": "4e18"})
    builder.run("late", builder.signals(40, 3), start=START_TS + 400)
    builder.run("slow", builder.signals(14, 3), period=3000)
    builder.run(
        "gappy",
        builder.signals(8, 2),
        times=[START_TS + t for t in (0, 1500, 3001, 5501, 11501, 17502, 18502, 90000)],
    )
    builder.run("murky", builder.signals(11, 6))
    builder.items["murky0", "start_date"] = "2024-01-01"
    builder.items["murky1", "qual_ref_period"] = "NaN"
    builder.items["murky2", "end_date"] = None
    builder.items["murky5", "end_date"] = "9" * 22
    del (
        builder.items["murky3", "qual_ref_period"],
        builder.items["murky4", "start_date"],
        builder.items["murky4", "end_date"],
    )
    builder.writes += [
        ("withdrawn", START_TS, 1.0),
        ("withdrawn", START_TS, None),
        ("unregistered", START_TS, 2.0),
    ]
    builder.items["only_metadata", "unit"] = "bar"
    builder.items["plant0", "qual_nb_points"] = " 42 "
    builder.lists.update(
        empty=[],
        alone=["plant0"],
        repeated=["plant0", "plant1", "plant0", "plant2"],
        blank=["plant0", None, "plant1"],
        headless=[None, "plant0", "plant1"],
        unknown=["plant0", "plant1", "nobody"],
        shifted=["plant0", "late0", "late1"],
        mixed=["slow0", "plant0", "plant1", "late2"],
        shorter=["plant0", "plant1", "offset1", "tight0"],
        apart=["plant0", "twin0", "twin1"],
        numbered=["still0", "flat0", "glacial1"],
        **{f"murky_at_{column}": ["plant0", f"murky{column}"] for column in range(6)},
    )
    return builder


def _build_requests(list_ids):
    plant_list_id = list_ids["plant"]
    specs = [
        (
            list_id,
            n_components,
            f"t_{name}_{n_components}",
            f"{name}/{n_components}",
            None,
        )
        for name, list_id in list_ids.items()
        for n_components in (1, 3)
    ]
    specs += [
        (list_ids["squat"], 12, "beyond_rank", "{pc_id}-$1-{x}-{pc_id}", 2),
        (list_ids["long"], 2, "same", None, 64),
        (plant_list_id, 2, "same", "other", 7),
        (plant_list_id, 4, "free", None, 1),
        (plant_list_id, 1, "also-free", "other", None),
        (list_ids["flat"], 1, "contested", "contested", None),
        (plant_list_id, 1, "contested", "contested", None),
        (plant_list_id, 1, "contested", "x", 0),
        (None, 1, "a", "a", None),
        (-1, 1, "a", "a", None),
        *(
            (plant_list_id, n_components, "b", "b", None)
            for n_components in (None, 0, 7, 2_000_000_000)
        ),
        *(
            (plant_list_id, 1, name, "c", None)
            for name in (None, "", "a b", "line\n", "é", "limits")
        ),
        (plant_list_id, 1, "d", "d", -1),
        (plant_list_id, 3, "e", "name of plant{pc_id}", None),
        (plant_list_id, 2, "f", "", None),
        (plant_list_id, 2, "g", "{PC_ID}", None),
    ]
    # The first third of the requests is submitted before any write, the second between the two batches of writes.
    submit_dates = [
        ARRIVAL_TIME + timedelta(days=2 * (3 * i // len(specs)) - 1)
        for i in range(len(specs))
    ]
    requests = [
        (100 + i, *spec, submit_dates[i] + timedelta(seconds=i // 2))
        for i, spec in enumerate(specs)
    ]
    interim_specs = [
        (list_ids[name], 2, "same", "same", None, ARRIVAL_TIME)
        for name in ("plant", "long", "flatcol")
    ]
    return requests + [
        (request_id, *spec) for request_id, spec in enumerate(interim_specs)
    ]


def _add_extremes(builder):
    overflow_matrix = builder.signals(40, 4)
    overflow_matrix[3:5, 0] = 1.7e308, -1.7e308
    scaled_matrices = {
        "huge": builder.signals(40, 4) * 1e300,
        "tiny": builder.signals(40, 4) * 1e-120,
    }
    for name, matrix in dict(scaled_matrices, over=overflow_matrix).items():
        builder.run(name, matrix)
        builder.writes.append((f"{name}1", START_TS, None))
    builder.run(
        "edges", builder.signals(12, 4), times=[-INT64_MAX - 1, *range(10), INT64_MAX]
    )


def build_store(store_dir, extremes=False):
    """Write the test tables. With ``extremes``, include values and timestamps at the limits of their data types."""
    builder = _build_series()
    if extremes:
        _add_extremes(builder)
    rng = builder.random

    def get_arrival_time(write_id):
        return ARRIVAL_TIME + timedelta(
            days=2 * int(write_id > len(builder.writes) - 900 or write_id % 11 == 0)
        )

    write_log = [
        (write_id, *write, get_arrival_time(write_id))
        for write_id, write in enumerate(builder.writes)
    ]
    write_log += write_log[::17]
    write_table(
        store_dir,
        tables.POINTS,
        [write_log[i] for i in rng.permutation(len(write_log))],
        n_files=3,
    )

    catalog_tsuids = sorted(
        {tsuid for tsuid, *_ in builder.writes} - {"unregistered"}
    ) + ["reserved"]
    write_table(
        store_dir,
        tables.CATALOG,
        [(tsuid, f"name of {tsuid}", None) for tsuid in catalog_tsuids],
    )
    write_table(
        store_dir,
        tables.METADATA,
        [(*key, value, "string") for key, value in builder.items.items()],
    )

    list_ids = {name: list_id for list_id, name in enumerate(builder.lists, 1)}
    entries = {
        name: [{"tsuid": tsuid, "func_id": f"name of {tsuid}"} for tsuid in tsuids]
        for name, tsuids in builder.lists.items()
    }
    entries["headless"][0] = None
    entries["blank"][1]["func_id"] = entries["repeated"][2]["func_id"] = (
        "name of plant3"
    )
    write_table(
        store_dir,
        tables.LISTS,
        [(list_id, name, entries[name]) for name, list_id in list_ids.items()],
    )
    write_table(store_dir, tables.REQUESTS, _build_requests(list_ids))
    write_table(
        store_dir,
        tables.LABELS,
        [(run, run % 2, "train" if run % 3 else "test") for run in range(12)],
    )

    headers = {"col": {"data": ["", "low"]}, "row": {"data": ["", "a"]}}
    limits_json = json.dumps(
        {
            "table_desc": {"title": "Limits"},
            "headers": headers,
            "content": {"cells": [[1]]},
        }
    )
    write_table(
        store_dir,
        tables.STORED_TABLES,
        [("limits", limits_json, NOON), ("broken", None, NOON)],
    )

    def make_points(*pairs):
        return [pair and {"ts": pair[0], "val": pair[1]} for pair in pairs]

    uploads = [
        (
            "name of plant0",
            make_points(
                (START_TS, 5.0),
                (START_TS, 6.0),
                (START_TS + 1, 7.0),
                (START_TS + 1000, NAN),
                None,
                (None, 1.0),
            ),
        ),
        ("name of plant0", make_points((START_TS + 1, 8.0), (START_TS + 137, 1.0))),
        ("name of withdrawn", make_points((START_TS, 3.0))),
        ("name of slow0", None),
        ("Name of plant0", make_points((1, 1.0), (2, None))),
        ("fresh and empty", []),
        (None, make_points((1, 1.0))),
    ]
    write_table(
        store_dir, tables.UPLOADS, [(i, *upload) for i, upload in enumerate(uploads)]
    )

    changes = [
        ("murky3", "qual_ref_period", "1000", None),
        ("murky3", "qual_ref_period", "7", False),
        ("murky3", "end_date", builder.items["plant0", "end_date"], True),
        ("twin0", "start_date", "5", True),
        ("twin0", "start_date", builder.items["twin0", "start_date"], False),
        ("slow1", "end_date", None, True),
        ("slow1", "end_date", builder.items["slow1", "end_date"], True),
        ("long0", "qual_ref_period", None, True),
        ("murky2", "end_date", "1", False),
        ("only_metadata", "Unit", "Pa", None),
        ("stranger", "unit", None, False),
    ]
    changes = [
        (i - 3, *change[:3], "number", change[3], NOON)
        for i, change in enumerate(changes)
    ]
    write_table(
        store_dir, tables.METADATA_CHANGES, changes[::-1] + changes[:4], n_files=3
    )

    tsuids_to_delete = ["long0", "long0", "PLANT0", None, "nobody", "reserved"]
    write_table(
        store_dir,
        tables.DELETIONS,
        [(i, tsuid, NOON) for i, tsuid in enumerate(tsuids_to_delete)],
    )

    tables_to_delete = [
        "limits",
        "limits",
        "BROKEN",
        "broken ",
        "t_*",
        None,
        "same",
        "t_twin_1",
    ]
    write_table(
        store_dir,
        tables.TABLE_DELETIONS,
        [(i, name, NOON) for i, name in enumerate(tables_to_delete)],
    )

    event_types = ["view", "View", "é", "buy", None]
    values = [None, NAN, INF, *rng.normal(size=40).tolist()]
    event_times = [
        datetime(1969, 12, 20) + timedelta(minutes=int(minute))
        for minute in rng.integers(0, 40_000, 500)
    ]
    events = [
        (ts, event_types[rng.integers(5)], values[rng.integers(43)])
        for ts in [*event_times, None]
    ]
    write_table(store_dir, tables.EVENTS, events + events[:30])

    vectors = builder.signals(25, 10).tolist() + builder.signals(26, 9).tolist()
    vectors += [vectors[0], None, [], [NAN] * 10, [1.0] * 9 + [None]]
    write_table(store_dir, tables.EMBEDDINGS, list(enumerate(vectors)))

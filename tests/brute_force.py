"""What the jobs without SQL should return, worked out in memory, one list at a time and in the plainest way."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from functools import cache
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

from tests.support import ANY

DAY_MS = 86_400_000


class _RefusalMatcher:
    """Equal to the status of any refusal."""

    def __eq__(self, status):
        return status not in ("ok", None)


ANY_REFUSAL = _RefusalMatcher()


class Fit(NamedTuple):
    """``clear`` tells for each axis whether its eigenvalue stands apart enough for the axis to be defined."""

    values: np.ndarray
    shares: np.ndarray
    axes: np.ndarray
    clear: np.ndarray


def centred(rows):
    shifted = rows - rows[0]
    return shifted - shifted.mean(axis=0)


def znormalised(rows):
    spread = centred(rows).std(axis=0)
    return centred(rows) / np.where(spread > 0, spread, 1)


def count_distinct_rows(rows):
    return len({tuple(row) for row in rows.tolist()})


def fit(rows):
    values, vectors = np.linalg.eigh(np.atleast_2d(np.cov(centred(rows), rowvar=False)))
    values = np.maximum(values[::-1], 0)
    axes = vectors.T[::-1].copy()
    for axis in axes:
        axis *= next(
            np.sign(loading)
            for loading in axis
            if abs(loading) >= np.abs(axis).max() - 1e-9
        )
    gaps = np.concatenate([[np.inf], -np.diff(values), [np.inf]])
    return Fit(
        values,
        values / values.sum(),
        axes,
        np.minimum(gaps[:-1], gaps[1:]) > 1e-7 * values[0],
    )


class Tables:
    def __init__(self, folder):
        self.folder = folder
        self.log = sorted(self.read("ts_points"), key=lambda write: write["write_id"])
        self.points = self.current(self.log)
        self.lists = {
            row["list_id"]: [e and e["tsuid"] for e in row["entries"]]
            for row in self.read("ts_lists")
        }
        self.items = {
            (row["tsuid"], row["md_name"]): row["md_value"]
            for row in self.read("ts_metadata")
        }
        self.names = {row["tsuid"]: row["func_id"] for row in self.read("ts_catalog")}
        self.series_names = set(self.names.values())
        self.table_names = {row["table_name"] for row in self.read("stored_tables")}
        self.requests = sorted(
            self.read("reduction_requests"),
            key=itemgetter("submitted_at", "request_id"),
        )

    def read(self, table):
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    @staticmethod
    def current(log):
        points = defaultdict(dict)
        for write in log:
            points[write["tsuid"]][write["ts"]] = write["val"]
            if write["val"] is None or not math.isfinite(write["val"]):
                del points[write["tsuid"]][write["ts"]]
        return points

    def timing(self, tsuid):
        try:
            start, end, period = (
                self.items[tsuid, item]
                for item in ("start_date", "end_date", "qual_ref_period")
            )
            numbers = int(start), int(end), int(float(period))
        except (KeyError, TypeError, ValueError):
            return None
        return numbers if all(abs(number) < 2**63 for number in numbers) else None

    def shared_timing(self, list_id):
        timings = {self.timing(tsuid) for tsuid in self.lists[list_id]}
        return timings.pop() if len(timings) == 1 else None

    def matrix(self, list_id, low=-math.inf, high=math.inf, points=None):
        return build_matrix(
            [(points or self.points)[tsuid] for tsuid in self.lists[list_id]], low, high
        )

    def matrices(self, min_width=2, min_distinct=2, points=None):
        for list_id, tsuids in self.lists.items():
            if len(tsuids) >= min_width:
                times, rows = self.matrix(list_id, points=points)
                if count_distinct_rows(rows) >= min_distinct:
                    yield list_id, times, rows

    def fitting(self):
        return [
            r
            for r in self.requests
            if 1 <= (r["n_components"] or 0) < len(self.lists.get(r["list_id"], []))
        ]

    def request_matrices(self):
        usable = {list_id: rows for list_id, _, rows in self.matrices()}
        return [
            (request, usable[request["list_id"]])
            for request in self.fitting()
            if request["list_id"] in usable
        ]

    def served(self, table=False, names=False, chunk=False):
        for request in self.fitting():
            timing = self.shared_timing(request["list_id"])
            bad_table = (
                not valid_table(request) or request["table_name"] in self.table_names
            )
            bad_names = not self.series_names.isdisjoint(output_names(request))
            bad_chunk = (
                request["nb_points_by_chunk"] is not None
                and request["nb_points_by_chunk"] < 1
            )
            if timing and not (
                table and bad_table or names and bad_names or chunk and bad_chunk
            ):
                times, rows = self.matrix(request["list_id"], *timing[:2])
                if count_distinct_rows(rows) >= 2:
                    yield request, times, rows


load_tables = cache(Tables)


def build_matrix(columns, low=-math.inf, high=math.inf):
    times = sorted(
        ts
        for ts in columns[0]
        if low <= ts <= high and all(ts in column for column in columns)
    )
    return times, np.array([[column[ts] for column in columns] for ts in times])


def valid_table(request):
    return re.fullmatch("[a-zA-Z0-9_-]+", request["table_name"] or "")


def output_names(request):
    pattern = "PC{pc_id}" if request["fid_pattern"] is None else request["fid_pattern"]
    pattern += "" if "{pc_id}" in pattern else "_PC{pc_id}"
    return [
        pattern.replace("{pc_id}", str(pc + 1)) for pc in range(request["n_components"])
    ]


def compute_scores(model, rows, pc):
    return (rows @ model.axes[pc]).tolist() if model.clear[pc] else [ANY] * len(rows)


def compute_residuals(rows, axes):
    return ((rows - rows @ axes.T @ axes) ** 2).sum(axis=1)


EXPECTED = {}


def register_expected(*key):
    def register(function):
        EXPECTED[function.__name__] = (function, key)
        return function

    return register


def _component_points(served, prepare):
    for request, times, rows in served:
        rows = prepare(rows)
        model = fit(rows)
        for pc, name in enumerate(output_names(request)):
            for ts, val in zip(times, compute_scores(model, rows, pc)):
                yield dict(
                    request_id=request["request_id"],
                    pc_id=pc + 1,
                    func_id=name,
                    ts=ts,
                    val=val,
                )


def _drop_column(column, rows):
    return (
        {name: value for name, value in row.items() if name != column} for row in rows
    )


@register_expected("pc_id", "ts")
def reduce_series_list(data):
    list_id = next(
        row["list_id"]
        for row in data.read("ts_lists")
        if row["list_name"] == "plant_wide"
    )
    call = dict(request_id=None, n_components=5, fid_pattern="plant")
    timing = data.shared_timing(list_id)
    served = [(call, *data.matrix(list_id, *timing[:2]))] if timing else []
    return _drop_column("request_id", _component_points(served, np.copy))


@register_expected("request_id", "pc_id", "ts")
def reduce_all_requests(data):
    return _component_points(data.served(table=True, names=True, chunk=True), np.copy)


@register_expected("request_id", "pc_id", "ts")
def reduce_centred(data):
    return _component_points(data.served(table=True, names=True, chunk=True), centred)


@register_expected("request_id", "pc_id", "ts")
def reduce_znormalised(data):
    return _drop_column("func_id", _component_points(data.served(), znormalised))


@register_expected("request_id", "pc_id")
def publish_variance_tables(data):
    for request, _, rows in data.served(table=True):
        shares = fit(rows).shares
        for pc in range(request["n_components"]):
            yield dict(
                request_id=request["request_id"],
                table_name=request["table_name"],
                pc_id=pc + 1,
                pc=f"PC_{pc + 1}",
                explained_variance=shares[pc],
                cumulative_explained_variance=shares[: pc + 1].sum(),
            )


@register_expected("request_id")
def publish_variance_documents(data):
    for request, _, rows in data.served(table=True):
        shares = fit(rows).shares[: request["n_components"]]
        yield dict(
            request_id=request["request_id"],
            title="Variance explained",
            table_name=request["table_name"],
            description="Explained variance from PCA operator",
            col_headers=["Var", "explained variance", "cumulative explained variance"],
            row_headers=["PC", *(f"PC_{pc + 1}" for pc in range(len(shares)))],
            cells=np.column_stack([shares, shares.cumsum()]).tolist(),
        )


@register_expected("request_id", "func_id", "md_name")
def publish_output_series(data):
    kinds = {
        "start_date": "date",
        "end_date": "date",
        "qual_ref_period": "number",
        "qual_nb_points": "number",
    }
    for request, times, _ in data.served(names=True):
        for name in output_names(request):
            for (item, kind), value in zip(
                kinds.items(), [*data.shared_timing(request["list_id"]), len(times)]
            ):
                series = dict(request_id=request["request_id"], func_id=name, tsuid=ANY)
                yield dict(series, md_name=item, md_value=str(value), md_type=kind)


@register_expected("request_id", "pc_id")
def reduce_with_restart(data):
    for request, times, rows in data.served():
        model = fit(rows)
        for pc in range(request["n_components"]):
            values = rows @ model.axes[pc]
            low, high = (values.min(), values.max()) if model.clear[pc] else (ANY, ANY)
            span = dict(nb_points=len(times), first_ts=times[0], last_ts=times[-1])
            yield dict(
                request_id=request["request_id"],
                pc_id=pc + 1,
                **span,
                min_val=low,
                max_val=high,
            )


def process_sequentially(data, requests, can_succeed):
    tables = dict.fromkeys(data.table_names)
    series = dict.fromkeys(data.series_names)
    for request in requests:
        request_id = request["request_id"]
        taken = [name for name in output_names(request) if name in series]
        if request["table_name"] in tables:
            yield dict(
                request_id=request_id,
                status="table_taken",
                blocked_by=tables[request["table_name"]],
            )
        elif taken:
            yield dict(
                request_id=request_id, status="name_taken", blocked_by=series[taken[0]]
            )
        elif can_succeed(request_id):
            tables[request["table_name"]] = request_id
            series.update(dict.fromkeys(output_names(request), request_id))
            yield dict(request_id=request_id, status="admitted", blocked_by=None)


@register_expected("request_id")
def admit_requests_in_order(data):
    return process_sequentially(
        data, filter(valid_table, data.fitting()), lambda request_id: True
    )


@register_expected("table_name", "row_no", "col_no")
def read_stored_tables(data):
    for stored in data.read("stored_tables"):
        try:
            document = json.loads(stored["doc_json"])
            title, cells = document["table_desc"]["title"], document["content"]["cells"]
            rows, columns = (
                document["headers"][side]["data"][1:] for side in ("row", "col")
            )
        except (KeyError, TypeError, ValueError):
            continue
        if [len(line) for line in cells] == [len(columns)] * len(rows):
            for row, column in np.ndindex(len(rows), len(columns)):
                cell = cells[row][column]
                place = dict(
                    table_name=stored["table_name"],
                    title=title,
                    row_no=row + 1,
                    col_no=column + 1,
                )
                number = (
                    float(cell)
                    if re.fullmatch(r"-?[0-9.]+(e[+-]?[0-9]+)?", str(cell))
                    else None
                )
                yield dict(
                    place, row_label=rows[row], col_label=columns[column], val=number
                )


def _usable_vectors(data):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in data.read("embeddings")
        if row["embedding"] is not None
    }
    vectors = {
        key: vector
        for key, vector in vectors.items()
        if np.isfinite(np.array(vector, float)).all()
    }
    length = max(
        (uses, length) for length, uses in Counter(map(len, vectors.values())).items()
    )[1]
    return {key: vector for key, vector in vectors.items() if len(vector) == length}


@register_expected("pc_id")
def publish_vector_variance(data):
    rows = np.array(list(_usable_vectors(data).values()))
    shares = fit(rows).shares
    for pc in range(min(rows.shape)):
        line = dict(
            table_name="variance_vectors",
            pc_id=pc + 1,
            pc=f"PC_{pc + 1}",
            explained_variance=shares[pc],
        )
        yield dict(line, cumulative_explained_variance=shares[: pc + 1].sum())


@register_expected("vec_id", "pc_id")
def reduce_prepared_vectors(data):
    vectors = _usable_vectors(data)
    rows = np.array(list(vectors.values()))
    model = fit(rows)
    for pc in range(8):
        for key, score in zip(vectors, compute_scores(model, rows, pc)):
            yield dict(
                vec_id=key,
                pc_id=pc + 1,
                score=score,
                explained_variance=model.shares[pc],
            )


def _compute_bucket_means(buckets):
    return {
        ts: values[0] + np.mean(np.array(values) - values[0])
        for ts, values in buckets.items()
    }


@register_expected("list_id", "pc_id", "ts")
def reduce_resampled(data):
    for list_id, tsuids in data.lists.items():
        timings = [data.timing(tsuid) for tsuid in tsuids]
        if len(tsuids) < 3 or not all(timing and timing[2] > 0 for timing in timings):
            continue
        starts, ends, periods = zip(*timings)
        columns = [defaultdict(list) for _ in tsuids]
        for column, tsuid in zip(columns, tsuids):
            for ts, val in data.points[tsuid].items():
                if max(starts) <= ts <= min(ends):
                    column[ts - (ts - max(starts)) % max(periods)].append(val)
        times, rows = build_matrix(
            [_compute_bucket_means(column) for column in columns]
        )
        for pc in range(2 if count_distinct_rows(rows) >= 2 else 0):
            for ts, val in zip(times, compute_scores(fit(rows), centred(rows), pc)):
                yield dict(list_id=list_id, pc_id=pc + 1, ts=ts, val=val)


@register_expected("pc_id", "ts_ms")
def reduce_event_series(data):
    series = defaultdict(lambda: defaultdict(list))
    for event in data.read("events"):
        if None not in (
            event["ts"],
            event["event_type"],
            event["value"],
        ) and math.isfinite(event["value"]):
            series[event["event_type"].encode()][
                (event["ts"].date() - date(1970, 1, 1)).days * DAY_MS
            ] += [event["value"]]
    times, rows = build_matrix(
        [_compute_bucket_means(series[kind]) for kind in sorted(series)]
    )
    model = fit(rows)
    for pc in range(2):
        for ts, val in zip(times, compute_scores(model, centred(rows), pc)):
            yield dict(
                pc_id=pc + 1, ts_ms=ts, val=val, explained_variance=model.shares[pc]
            )


@register_expected("list_id", "ts")
def scores_wide(data):
    for list_id in (
        key
        for key, tsuids in data.lists.items()
        if len(tsuids) >= 4 and data.shared_timing(key)
    ):
        start, end, period = data.shared_timing(list_id)
        times, rows = data.matrix(list_id, start, end)
        if count_distinct_rows(rows) >= 2:
            for ts, first, second, third in zip(
                times, *(compute_scores(fit(rows), rows, pc) for pc in range(3))
            ):
                chunk = (ts - start) // (period * 50_000) if period > 0 else None
                yield dict(
                    list_id=list_id,
                    chunk_index=chunk,
                    ts=ts,
                    pc_1=first,
                    pc_2=second,
                    pc_3=third,
                )


@register_expected("list_id", "pos_a", "pos_b")
def covariance_matrices(data):
    for list_id, times, rows in data.matrices(min_width=1, min_distinct=1):
        if len(times) >= 2:
            matrix = np.atleast_2d(np.cov(centred(rows), rowvar=False))
            for a, b in zip(*np.triu_indices(len(matrix))):
                norm = math.sqrt(matrix[a, a] * matrix[b, b])
                place = dict(
                    list_id=list_id, pos_a=a + 1, pos_b=b + 1, n_rows=len(times)
                )
                yield dict(
                    place,
                    covariance=matrix[a, b],
                    correlation=matrix[a, b] / norm if norm else None,
                )


@register_expected("request_id", "pc_id", "pos")
def fit_component_loadings(data):
    for request, rows in data.request_matrices():
        model, means = fit(rows), rows.mean(axis=0)
        for pc in range(request["n_components"]):
            for pos, tsuid in enumerate(data.lists[request["list_id"]]):
                place = dict(
                    request_id=request["request_id"],
                    pc_id=pc + 1,
                    pos=pos + 1,
                    tsuid=tsuid,
                )
                loading = model.axes[pc, pos] if model.clear[pc] else ANY
                yield dict(
                    place,
                    loading=loading,
                    eigenvalue=model.values[pc],
                    mean_val=means[pos],
                )


@register_expected("request_id", "pos")
def series_retained_variance(data):
    for request, rows in data.request_matrices():
        kept = fit(rows).axes[: request["n_components"]]
        rows = centred(rows)
        errors = ((rows - rows @ kept.T @ kept) ** 2).mean(axis=0)
        columns = zip(data.lists[request["list_id"]], errors, rows.var(axis=0))
        for pos, (tsuid, error, variance) in enumerate(columns, 1):
            retained = 1 - error / variance if variance else None
            yield dict(
                request_id=request["request_id"],
                pos=pos,
                tsuid=tsuid,
                rms_error=error**0.5,
                retained=retained,
            )


def _count_required_components(shares, percent):
    return next(
        count
        for count in range(1, len(shares) + 1)
        if shares[:count].sum() >= percent / 100 - 1e-9
    )


@register_expected("list_id", "scaling", "target_percent")
def choose_component_count(data):
    for list_id, _, rows in data.matrices():
        for scaling, shares in (
            ("raw", fit(rows).shares),
            ("znorm", fit(znormalised(rows)).shares),
        ):
            for target in (80, 90, 95, 99):
                count = _count_required_components(shares, target)
                choice = dict(
                    list_id=list_id,
                    scaling=scaling,
                    target_percent=target,
                    n_components=count,
                )
                yield dict(
                    choice,
                    explained_variance=shares[:count].sum(),
                    reducible=count < len(shares),
                )


@register_expected("list_id", "pc_id", "place")
def top_series_per_component(data):
    for list_id, _, rows in data.matrices(3):
        model = fit(znormalised(rows))
        for pc in range(2):
            left = dict(enumerate(model.axes[pc] ** 2))
            for place in (1, 2, 3):
                pos = min(
                    pos
                    for pos, weight in left.items()
                    if weight >= max(left.values()) - 1e-9
                )
                tsuid = data.lists[list_id][pos]
                entry = dict(
                    pos=pos + 1,
                    tsuid=tsuid,
                    func_id=data.names.get(tsuid),
                    contribution=left.pop(pos),
                )
                entry = entry if model.clear[pc] else dict.fromkeys(entry, ANY)
                yield dict(list_id=list_id, pc_id=pc + 1, place=place, **entry)


@register_expected("list_id", "day_ts")
def daily_component_drift(data):
    for list_id, times, rows in data.matrices():
        days, previous = np.array(times) // DAY_MS, None
        for day in np.unique(days):
            of_day = rows[days == day]
            if count_distinct_rows(of_day) >= 2:
                model = fit(of_day)
                place = dict(
                    list_id=list_id,
                    day_ts=day * DAY_MS,
                    n_rows=len(of_day),
                    explained_variance=model.shares[0],
                )
                yield dict(
                    place,
                    similarity=(
                        None if previous is None else abs(model.axes[0] @ previous)
                    ),
                )
                previous = model.axes[0]


@register_expected("list_id", "pos", "ts")
def denoise_series(data):
    for list_id, times, rows in data.matrices():
        model = fit(znormalised(rows))
        kept = model.axes[
            : min(_count_required_components(model.shares, 90), rows.shape[1] - 1)
        ]
        rebuilt = znormalised(rows) @ kept.T @ kept * centred(rows).std(
            axis=0
        ) + rows.mean(axis=0)
        for (row, column), value in np.ndenumerate(rebuilt):
            yield dict(
                list_id=list_id,
                pos=column + 1,
                ts=times[row],
                n_components=len(kept),
                denoised=value,
            )


@register_expected("list_id", "place")
def rank_abnormal_timestamps(data):
    for list_id, times, rows in data.matrices(3):
        rows = znormalised(rows)
        model = fit(rows)
        left = {
            row: value
            for row, value in enumerate(compute_residuals(rows, model.axes[:2]))
            if value > 1e-6
        }
        for place in range(1, min(10, len(left)) + 1):
            largest = max(left.values())
            row = min(row for row, value in left.items() if value >= largest - 1e-9)
            t_squared = ((model.axes[:2] @ rows[row]) ** 2 / model.values[:2]).sum()
            yield dict(
                list_id=list_id,
                place=place,
                ts=times[row],
                residual=left.pop(row),
                t_squared=t_squared,
            )


@register_expected("list_id", "ts")
def project_with_saved_model(data):
    for list_id, times, rows in data.matrices(3):
        half = (len(times) + 1) // 2
        if count_distinct_rows(rows[:half]) >= 2:
            rows = rows - rows[0]
            model, later = fit(rows[:half]), rows[half:] - rows[:half].mean(axis=0)
            left = (
                compute_residuals(later, model.axes[:2])
                if model.clear[1]
                else [ANY] * len(later)
            )
            projected = (compute_scores(model, later, pc) for pc in range(2))
            for ts, first, second, residual in zip(times[half:], *projected, left):
                yield dict(
                    list_id=list_id, ts=ts, pc_1=first, pc_2=second, residual=residual
                )


@register_expected("list_id", "ts")
def pooled_components(data):
    pools = defaultdict(list)
    for list_id, tsuids in data.lists.items():
        metrics = tuple(data.items.get((tsuid, "metric")) for tsuid in tsuids)
        if len(metrics) >= 3 and None not in metrics:
            pools[metrics].append(list_id)
    for members in pools.values():
        placed = [
            (list_id, ts, row)
            for list_id in members
            for ts, row in zip(*data.matrix(list_id))
        ]
        rows = np.array([row for *_, row in placed])
        if count_distinct_rows(rows) >= 2:
            projected = (
                compute_scores(fit(rows), centred(rows), pc) for pc in range(2)
            )
            for (list_id, ts, _), first, second in zip(placed, *projected):
                yield dict(
                    list_id=list_id,
                    ts=ts,
                    pool_id=min(members),
                    pc_1=first,
                    pc_2=second,
                )


@register_expected("list_id", "pos", "ts")
def impute_by_components(data):
    for list_id, tsuids in data.lists.items():
        columns = [data.points[tsuid] for tsuid in tsuids]
        times = [
            ts
            for ts, n in Counter(ts for column in columns for ts in column).items()
            if n > len(tsuids) / 2
        ]
        rows = np.array(
            [[column.get(ts, np.nan) for column in columns] for ts in times]
        )
        if len(tsuids) < 3 or len(times) < 10 or np.isnan(rows).all(axis=0).any():
            continue
        holes = np.isnan(rows)
        mean = np.nanmean(rows, axis=0)
        spread = np.where(
            np.nanmin(rows, axis=0) == np.nanmax(rows, axis=0),
            1,
            np.nanstd(rows, axis=0),
        )
        filled = np.where(holes, 0, (rows - mean) / spread)
        for _ in range(10 if holes.any() else 0):
            axes = np.linalg.eigh(np.cov(filled, rowvar=False)).eigenvectors[:, -2:]
            filled = np.where(
                holes, filled.mean(axis=0) + centred(filled) @ axes @ axes.T, filled
            )
        for row, column in zip(*np.nonzero(holes)):
            value = filled[row, column] * spread[column] + mean[column]
            yield dict(list_id=list_id, pos=column + 1, ts=times[row], val=value)


@register_expected("list_id", "pc_id")
def trimmed_components(data):
    for list_id, times, kept in data.matrices(3):
        for _ in range(5):
            if count_distinct_rows(kept) >= 2:
                model = fit(kept)
                left = compute_residuals(centred(kept), model.axes[:2])
                kept = kept[
                    (left <= 12 * left.mean()) | (left <= 1e-9 * model.values.sum())
                ]
        for pc in range(2):
            share = fit(kept).shares[pc] if count_distinct_rows(kept) >= 2 else None
            yield dict(
                list_id=list_id,
                pc_id=pc + 1,
                n_rows=len(times),
                n_kept=len(kept),
                explained_variance=share,
            )


@register_expected("tsuid")
def redundant_series_groups(data):
    groups = {}
    for pair in covariance_matrices(data):
        a, b = (
            data.lists[pair["list_id"]][pair[side] - 1] for side in ("pos_a", "pos_b")
        )
        if a != b and pair["n_rows"] >= 10 and abs(pair["correlation"] or 0) >= 0.95:
            joined = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(joined, joined))
    return (
        dict(tsuid=tsuid, group_tsuid=min(group), n_series=len(group))
        for tsuid, group in groups.items()
    )


@register_expected("list_id", "ts")
def component_regression(data):
    for list_id, times, rows in data.matrices(4):
        cut = len(times) * 4 // 5
        if len(times) < 10 or count_distinct_rows(rows[:cut, 1:]) < 2:
            continue
        others = rows[:, 1:] - rows[0, 1:]
        spread = others[:cut].std(axis=0)
        others = (others - others[:cut].mean(axis=0)) / np.where(
            spread > 0, spread, np.inf
        )
        model = fit(others[:cut])
        if model.values[1] >= 1e-9:
            design = np.column_stack([others @ model.axes[:2].T, np.ones(len(times))])
            predicted = design @ np.linalg.lstsq(design[:cut], rows[:cut, 0])[0]
            for row in range(cut, len(times)):
                yield dict(
                    list_id=list_id,
                    ts=times[row],
                    observed=rows[row, 0],
                    predicted=predicted[row],
                )


@register_expected("list_id", "pc_id")
def stream_explained_variance(data, points=None):
    for list_id, times, rows in data.matrices(points=points):
        shares = fit(rows).shares
        for pc in range(min(3, len(shares) - 1)):
            line = dict(
                list_id=list_id,
                pc_id=pc + 1,
                n_rows=len(times),
                explained_variance=shares[pc],
            )
            yield dict(line, cumulative_explained_variance=shares[: pc + 1].sum())


@register_expected("stage", "list_id", "pc_id")
def refit_after_new_writes(data):
    earlier = data.current(
        write for write in data.log if write["written_at"] < datetime(2024, 7, 1)
    )
    for stage, points in (("first", earlier), ("updated", data.points)):
        for line in _drop_column(
            "cumulative_explained_variance", stream_explained_variance(data, points)
        ):
            yield dict(stage=stage, **line)


@register_expected("list_id", "ts")
def stream_component_scores(data):
    for list_id, times, rows in data.matrices(3):
        for ts, first, second in zip(
            times, *(compute_scores(fit(rows), rows, pc) for pc in range(2))
        ):
            yield dict(list_id=list_id, ts=ts, pc_1=first, pc_2=second)


@register_expected("list_id", "ts")
def stream_adaptive_scores(data, points=None):
    for list_id, times, rows in data.matrices(3, points=points):
        days = np.array(times) // DAY_MS
        model = None
        version = 0
        weights = np.empty(0)
        waiting = 0
        for day in np.unique(days):
            seen = rows[days <= day]
            fading = 0.5 ** ((day - days[len(weights) - 1]) / 7) if model else 1
            weights = np.append(weights * fading, np.ones(len(seen) - len(weights)))
            if count_distinct_rows(seen[weights > 0]) >= 2 and (
                not model or weights.sum() >= 3
            ):
                model = _fit_weighted_model(seen, weights, model)
                version = version + 1
            for row in range(waiting, len(seen) if model else 0):
                first, second = model[1] @ (rows[row] - rows[0] - model[0])
                yield dict(
                    list_id=list_id,
                    ts=times[row],
                    pc_1=first,
                    pc_2=second,
                    model_version=version,
                )
                waiting = row + 1


def _fit_weighted_model(rows, weights, previous):
    """The weighted mean, measured from the first row, and two axes that continue the previous ones."""
    mean = np.average(rows - rows[0], axis=0, weights=weights)
    weighted = (rows - rows[0] - mean) * np.sqrt(weights)[:, None]
    fitted = fit(np.vstack([weighted, -weighted]))
    axes = fitted.axes[:2] * (fitted.shares[:2, None] > 1e-12)
    if previous:
        closeness = np.abs(previous[1] @ axes.T)
        axes = axes if closeness.argmax() in (0, 3) else axes[::-1]
        axes = axes * np.where(
            (previous[1] * axes).sum(axis=1, keepdims=True) < 0, -1, 1
        )
    return mean, axes


@register_expected("request_id", "pc_id", "ts")
def extend_published_series(data):
    for request, _, fitted_rows in data.served(table=True, names=True, chunk=True):
        start, end, _ = data.shared_timing(request["list_id"])
        times, rows = data.matrix(request["list_id"], start)
        for pc, name in enumerate(output_names(request)):
            series = dict(request_id=request["request_id"], pc_id=pc + 1, func_id=name)
            for ts, val in zip(times, compute_scores(fit(fitted_rows), rows, pc)):
                yield dict(series, ts=ts, val=val, appended=ts > end)


@register_expected("request_id")
def find_stale_reductions(data):
    for request in (
        request for request in data.fitting() if data.shared_timing(request["list_id"])
    ):
        list_id, count = request["list_id"], request["n_components"]
        seen = data.current(
            write
            for write in data.log
            if write["written_at"] <= request["submitted_at"]
        )
        (old_times, old_rows), (new_times, new_rows) = (
            build_matrix(
                [points[tsuid] for tsuid in data.lists[list_id]],
                *data.shared_timing(list_id)[:2],
            )
            for points in (seen, data.points)
        )
        old, new = dict(zip(old_times, old_rows.tolist())), dict(
            zip(new_times, new_rows.tolist())
        )
        n_same = sum(new.get(ts) == row for ts, row in old.items())
        lost = None
        if (
            min(count_distinct_rows(old_rows), count_distinct_rows(new_rows)) >= 2
            and -np.diff(fit(old_rows).shares)[count - 1] > 1e-9
        ):
            held = ((centred(new_rows) @ fit(old_rows).axes[:count].T) ** 2).sum() / (
                centred(new_rows) ** 2
            ).sum()
            lost = fit(new_rows).shares[:count].sum() - held
        yield dict(
            request_id=request["request_id"],
            n_added=len(new.keys() - old.keys()),
            n_removed=len(old.keys() - new.keys()),
            n_changed=len(old.keys() & new.keys()) - n_same,
            n_same=n_same,
            variance_lost=lost,
        )


def _try_serve_request(data, request, tables):
    """Serve one request if possible, taking its names. Returns its share of variance and its number of points."""
    data.requests, data.table_names = [request], set(tables)
    for _, times, rows in data.served(table=True, names=True, chunk=True):
        tables[request["table_name"]] = request["request_id"]
        data.series_names.update(output_names(request))
        return (
            fit(rows).shares[: request["n_components"]].sum(),
            len(times) * request["n_components"],
        )


@register_expected("request_id")
def retry_refused_requests(original):
    data = Tables(original.folder)
    tables = dict.fromkeys(data.table_names)
    first = {
        request["request_id"]: _try_serve_request(data, request, tables)
        for request in original.requests
    }
    for change in sorted(data.read("metadata_changes"), key=itemgetter("change_id")):
        if (
            change["force_update"]
            or (change["tsuid"], change["md_name"]) not in data.items
        ):
            data.items[change["tsuid"], change["md_name"]] = change["md_value"]
    doomed = {deletion["tsuid"] for deletion in data.read("ts_deletions")}
    data.items = {
        item: value for item, value in data.items.items() if item[0] not in doomed
    }
    data.series_names -= {data.names.get(tsuid) for tsuid in doomed}
    for deletion in data.read("table_deletions"):
        tables.pop(deletion["table_name"], None)
    for request in original.requests:
        request_id = request["request_id"]
        share, nb_points = (
            first[request_id] or _try_serve_request(data, request, tables) or (None, 0)
        )
        statuses = dict(
            first_status="ok" if first[request_id] else ANY_REFUSAL,
            status="ok" if nb_points else ANY_REFUSAL,
        )
        outcome = dict(
            request_id=request_id,
            **statuses,
            explained_variance=share,
            nb_points=nb_points,
        )
        yield dict(outcome, has_table=request_id in tables.values())

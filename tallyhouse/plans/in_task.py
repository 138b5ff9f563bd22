"""Arrow UDFs for loops that Spark expressions cannot represent. Callers bound the group sizes.

This module imports nothing else from the package and is pickled by value, so the package does not
need to be installed on the executors.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ACCOUNT_FIELDS = ("country_id", "book", "resource_no")
_STEP_FIELDS = ("rounded", "is_half", "if_absent", "minimum", "code")


def replay(
    batches: Iterator[pa.RecordBatch], scope: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Post requests sequentially from rows sorted by scope, with opening balances first.

    Only one batch and the balances of the current scope are held in memory at a time.
    """
    current_key, balances, caps = None, {}, {}
    for batch in batches:
        request_mask = batch["opening"].is_null()
        requests = batch.filter(request_mask).drop_columns("opening")
        openings = _iter_with_account_key(
            batch["opening"].drop_null(), ("balance", "cap")
        )
        steps = _iter_with_account_key(requests["steps"].flatten(), _STEP_FIELDS)
        step_counts = _to_pylist(requests["steps"].value_lengths())
        headers = zip(_to_pylist(requests["fault"]), step_counts)
        reject_codes, before, after = [], [], []
        for key, is_request in zip(
            zip(*(_to_pylist(batch[name]) for name in scope)), _to_pylist(request_mask)
        ):
            if key != current_key:
                current_key, balances, caps = key, {}, {}
            if is_request:
                fault, step_count = next(headers)
                request_steps = list(islice(steps, step_count))
                reject_codes.append(
                    _post_request(request_steps, fault, balances, caps, before, after)
                )
            else:
                account, balance, cap = next(openings)
                balances[account], caps[account] = balance, cap
        if reject_codes:
            offsets = pa.array(list(accumulate(step_counts, initial=0)), pa.int32())
            yield (
                requests.append_column(
                    "reject_code", pa.array(reject_codes, pa.string())
                )
                .append_column("before", _to_list_array(offsets, before))
                .append_column("after", _to_list_array(offsets, after))
            )


def _to_list_array(offsets: pa.Array, balances: list) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, pa.array(balances, pa.int64()))


def _post_request(
    steps: list[tuple],
    fault: str | None,
    balances: dict,
    caps: dict,
    before: list,
    after: list,
) -> str | None:
    """Post one request and return its reject code, or None if it is accepted.

    Updates `balances` in place and appends each step's balances to `before` and `after`.
    """
    reject_code = _first_reject_code(steps, balances) or fault
    for account, rounded, is_half, if_absent, _, _ in steps:
        balance = balances.get(account)
        before.append(balance)
        if reject_code is None and (balance is not None or if_absent == "open"):
            total = (balance or 0) + rounded
            if is_half and total <= 0:
                total -= 1
            cap = None if balance is None else caps.get(account)
            balance = balances[account] = total if cap is None else min(total, cap)
        after.append(balance)
    return reject_code


def _first_reject_code(steps: list[tuple], balances: dict) -> str | None:
    for account, _, _, if_absent, minimum, code in steps:
        balance = balances.get(account)
        if balance is None and if_absent == "refuse":
            return code
        if minimum is not None and (balance or 0) < minimum:
            return code
    return None


def _iter_with_account_key(
    structs: pa.StructArray, fields: Sequence[str]
) -> Iterator[tuple]:
    account_keys = zip(*(_to_pylist(structs.field(name)) for name in _ACCOUNT_FIELDS))
    return zip(account_keys, *(_to_pylist(structs.field(name)) for name in fields))


def _to_pylist(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list, several times faster than `to_pylist`."""
    if pa.types.is_integer(column.type) and column.null_count:
        return column.to_pandas(integer_object_nulls=True).tolist()
    if isinstance(column, pa.StringArray):
        # Dictionary encoding makes equal strings share one object, which is hashed only once.
        encoded = column.dictionary_encode(null_encoding="encode")
        return encoded.dictionary.to_numpy(zero_copy_only=False)[
            encoded.indices.to_numpy()
        ].tolist()
    return column.to_numpy(zero_copy_only=False).tolist()


def label_components(edges: pa.Table) -> pa.Table:
    """Label each node of one graph with the lowest node ID in its connected component."""
    neighbours = _build_adjacency_list(edges)
    component_by_node = {}
    for node in sorted(neighbours):
        if node not in component_by_node:
            component_by_node.update(
                (member, node) for member, _, _ in _multi_source_bfs(neighbours, [node])
            )
    return pa.table(
        {
            "graph": pa.repeat(edges["graph"][0], len(component_by_node)),
            "node": list(component_by_node),
            "component": list(component_by_node.values()),
        }
    )


def find_nearest(edges: pa.Table, sources: pa.Table) -> pa.Table:
    """For each label of one graph, find the nearest source of every reachable node."""
    neighbours = _build_adjacency_list(edges)
    starts = defaultdict(list)
    for label, node in zip(_to_pylist(sources["label"]), _to_pylist(sources["node"])):
        starts[label].append(node)
    rows = [
        (label, *result)
        for label in starts
        for result in _multi_source_bfs(neighbours, starts[label])
    ]
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(["label", "node", "hops", "source"])
    }
    first_row_indices = pa.repeat(pa.scalar(0), len(rows))
    return pa.table({"graph": sources["graph"].take(first_row_indices), **columns})


def _build_adjacency_list(edges: pa.Table) -> dict[int, list[int]]:
    neighbours = defaultdict(list)
    for low, high in zip(_to_pylist(edges["low"]), _to_pylist(edges["high"])):
        neighbours[low].append(high)
        neighbours[high].append(low)
    return neighbours


def _multi_source_bfs(
    neighbours: dict[int, list[int]], starts: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (node, distance, nearest start) in breadth-first order. Ties go to the lowest start."""
    queue = [(start, 0, start) for start in sorted(starts)]
    visited = set(starts)
    for node, hops, start in queue:
        yield node, hops, start
        unvisited = [
            neighbour
            for neighbour in neighbours.get(node, ())
            if neighbour not in visited
        ]
        visited.update(unvisited)
        queue.extend((neighbour, hops + 1, start) for neighbour in unvisited)

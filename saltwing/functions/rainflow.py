"""Rainflow cycle counting over array columns, using the four-point method."""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rainflow(values: Column) -> Column:
    """Return each array's closed cycle ranges (`full`) and remaining turning points (`residue`).

    A cycle that closes within a segment also closes in the complete series, so segments can be counted
    independently, followed by a pass over their residues concatenated in order.
    """
    return F.arrow_udf(
        _count_cycles_batch, "struct<full: array<double>, residue: array<double>>"
    )(values)


def _count_cycles_batch(lists: pa.Array) -> pa.Array:
    list_type = pa.list_(pa.float64())
    results = (
        _count_cycles(values.values.to_numpy().tolist() if values.is_valid else [])
        for values in lists
    )
    return pa.array(
        results, pa.struct({"full": list_type, "residue": list_type}), size=len(lists)
    )


def _count_cycles(values: list[float]) -> tuple[list[float], list[float]]:
    cycle_ranges, residue = [], []
    for value in values:
        if residue and value == residue[-1]:
            continue
        if len(residue) > 1 and (residue[-2] < residue[-1]) == (residue[-1] < value):
            residue.pop()
        while len(residue) > 2 and abs(residue[-2] - residue[-1]) <= min(
            abs(residue[-3] - residue[-2]), abs(residue[-1] - value)
        ):
            cycle_ranges.append(abs(residue.pop() - residue.pop()))
        residue.append(value)
    return cycle_ranges, residue

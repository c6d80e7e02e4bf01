"""Keep generated surrogate keys stable across partial rebuilds of the gold layer."""

from pyspark.sql import DataFrame

from cargolake.gold.dimensions import key_column, supplier_names, vehicle_types
from cargolake.gold.model import FACTS
from cargolake.operators.numbering import assign_new_surrogate_keys
from cargolake.sources.lake import Layer
from cargolake.sources.tables import Tables

SURROGATE_KEY_SOURCES = {"dim_veiculo": vehicle_types, "dim_fornecedor": supplier_names}


def extend_stored_dimensions(
    tables: Tables, gold: Layer, *facts: str
) -> dict[str, DataFrame]:
    """Append new members to dimensions with generated keys and return those dimensions.

    Only dimensions referenced by ``facts`` and already stored in ``gold`` are included.
    Regenerating their keys would break foreign keys in facts and partitions that are not rewritten.
    """
    dimensions = {}
    for name, read_values in SURROGATE_KEY_SOURCES.items():
        key = key_column(name)
        if any(key in FACTS[fact].columns for fact in facts) and gold.has(name):
            new_members = assign_new_surrogate_keys(
                gold.read(name), read_values(tables), key
            )
            if not new_members.isEmpty():
                gold.append(name, new_members)
            dimensions[name] = gold.read(name)
    return dimensions

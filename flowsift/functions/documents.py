"""SQL expressions for flattening nested documents."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from flowsift.functions.literals import string


def flatten_leaves(schema: StructType) -> str:
    """Flatten a row into an array of (`leaf_path`, `number_value`, `text_value`) structs.

    Each path joins keys and array indices with '/', e.g. `clip_params/dst_port/lower`.
    """
    field_exprs = (
        _leaves(f"`{field.name}`", field.dataType, [string(field.name)])
        for field in schema
    )
    return f"concat({', '.join(field_exprs)})"


def _leaves(value: str, data_type: DataType, path: list[str]) -> str:
    item_var = f"item_{len(path)}"
    index_var = f"place_{len(path)}"
    if isinstance(data_type, StructType):
        field_exprs = (
            _leaves(f"{value}.`{f.name}`", f.dataType, [*path, string(f.name)])
            for f in data_type
        )
        return f"concat({', '.join(field_exprs)})"
    if isinstance(data_type, MapType):
        entry_expr = _leaves(
            f"{item_var}.value", data_type.valueType, [*path, f"{item_var}.key"]
        )
        return f"flatten(transform(map_entries({value}), {item_var} -> {entry_expr}))"
    if isinstance(data_type, ArrayType):
        element_expr = _leaves(
            item_var, data_type.elementType, [*path, f"string({index_var})"]
        )
        return (
            f"flatten(transform({value}, ({item_var}, {index_var}) -> {element_expr}))"
        )
    number, text = (
        ("NULL", value) if isinstance(data_type, StringType) else (value, "NULL")
    )
    return (
        f"array(struct(concat_ws('/', {', '.join(path)}) AS leaf_path, "
        f"double({number}) AS number_value, string({text}) AS text_value))"
    )

"""Reading and writing the order tables: files, databases and saved reports."""

from ordersight.sources.tables import (
    ORDER_TABLES,
    bind_columns,
    load_order_tables,
    read_order_table,
)

__all__ = ["ORDER_TABLES", "bind_columns", "load_order_tables", "read_order_table"]

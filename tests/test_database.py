"""Tables spread over several SQLite files are read whole, in ranges of equal size."""

import os
import sqlite3

from ordersight.sources.database import read_sqlite_table, sqlite_tables_in
from ordersight.sources.preference import REQUIRED, choose_order_source


def test_a_folder_of_files_is_one_database(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "orders.db", "products")
    os.makedirs(folder)
    for name, ids in (("0.db", range(7)), ("1.db", range(0)), ("2.db", range(7, 10))):
        con = sqlite3.connect(os.path.join(folder, name))
        con.execute(
            "CREATE TABLE products (product_id TEXT, product_category_name TEXT, product_title TEXT,"
            " product_photos_qty INTEGER, product_weight_g INTEGER)"
        )
        con.executemany("INSERT INTO products VALUES (?, 'toys', 'made up', 1, ?)", [(str(i), i) for i in ids])
        con.commit()
        con.close()
    open(os.path.join(folder, "2-a.unfinished"), "w").close()
    database = os.path.dirname(folder)
    assert sqlite_tables_in(database) == {"products"}
    table = read_sqlite_table(spark, database, "products", num_partitions=4)
    parts = [[r.product_id for r in part] for part in table.rdd.glom().collect()]
    assert parts == [["0", "1", "2"], ["3", "4", "5"], ["6", "7", "8"], ["9"]]


def test_a_folder_of_files_is_preferred_once_it_has_all_tables(spark, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    for name in REQUIRED:
        os.makedirs(os.path.join(data, name))
        os.makedirs(os.path.join(data, "orders.db", name))
    for name in REQUIRED:
        assert choose_order_source(spark, scratch_dir) == ("csv", data)
        open(os.path.join(data, "orders.db", name, "0.db"), "w").close()
    assert choose_order_source(spark, scratch_dir) == ("database", os.path.join(data, "orders.db"))

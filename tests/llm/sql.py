"""DuckDB SQL over DataFrames."""

import duckdb


def run_duckdb_query(sql, **tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table.toArrow())
        return connection.sql(sql).fetchall()

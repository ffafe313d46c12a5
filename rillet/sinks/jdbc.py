"""Upserts into a database table over JDBC: bulk-load a staging table, then one MERGE.

Rows are written by the executors in parallel (``DataFrame.write.jdbc``); only the
final ``MERGE`` statement runs on the Spark driver, over one connection.  Values
are absolute (counts, not increments), so replaying a batch leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


class JdbcUpsert:
    def __init__(self, url: str, table: str, keys: list[str], values: list[str],
                 properties: dict[str, str] | None = None, dialect: str = "merge",
                 column_types: str | None = None):
        self.url = url
        self.table = table
        self.keys = list(keys)
        self.values = list(values)
        self.properties = dict(properties or {})
        self.dialect = dialect
        self.column_types = column_types

    def statement(self, staging: str) -> str:
        """The upsert from ``staging`` into the table (SQL:2003 MERGE, or MySQL's ON DUPLICATE KEY)."""
        cols = self.keys + self.values
        if self.dialect == "mysql":
            updates = ", ".join(f"{c} = VALUES({c})" for c in self.values)
            return (f"INSERT INTO {self.table} ({', '.join(cols)}) SELECT {', '.join(cols)} "
                    f"FROM {staging} ON DUPLICATE KEY UPDATE {updates}")
        on = " AND ".join(f"t.{k} = s.{k}" for k in self.keys)
        sets = ", ".join(f"{c} = s.{c}" for c in self.values)
        return (f"MERGE INTO {self.table} t USING {staging} s ON {on} "
                f"WHEN MATCHED THEN UPDATE SET {sets} "
                f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) "
                f"VALUES ({', '.join('s.' + c for c in cols)})")

    def write(self, rows: DataFrame, epoch: int) -> None:
        staging = f"{self.table}_staging_{int(epoch)}_{uuid.uuid4().hex[:8]}"
        writer = rows.select(*self.keys, *self.values).write.mode("errorifexists")
        if self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types)
        writer.jdbc(self.url, staging, properties=self.properties)
        jvm = rows.sparkSession.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, value)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.createStatement()
            stmt.executeUpdate(self.statement(staging))
            stmt.executeUpdate(f"DROP TABLE {staging}")
            stmt.close()
        finally:
            conn.close()

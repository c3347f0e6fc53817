"""Relational sink: append a report to a database table over JDBC.

The caller supplies the URL, table and connection properties (user, password,
driver). Rows are appended by default, so a rerun adds rows; pass ``mode="overwrite"``
to replace the table instead. Each partition opens its own connection, and the
number of partitions caps the number of concurrent connections.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

APPEND = "append"

JDBC_URL_CONF = "bidlens.jdbc.url"
JDBC_USER_CONF = "bidlens.jdbc.user"
JDBC_PASSWORD_CONF = "bidlens.jdbc.password"
JDBC_DRIVER_CONF = "bidlens.jdbc.driver"
JDBC_MODE_CONF = "bidlens.jdbc.mode"
JDBC_MAX_CONNECTIONS = 16


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = APPEND,
    max_connections: int = JDBC_MAX_CONNECTIONS,
) -> None:
    """Write ``df`` into ``table`` at ``url`` with the given save mode."""
    df.coalesce(max_connections).write.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def session_jdbc_target(spark: SparkSession) -> tuple[str, dict[str, str], str] | None:
    """The ``(url, properties, mode)`` configured on the session, or None when unset."""
    url = spark.conf.get(JDBC_URL_CONF, None)
    if not url:
        return None
    props = {}
    settings = (("user", JDBC_USER_CONF), ("password", JDBC_PASSWORD_CONF), ("driver", JDBC_DRIVER_CONF))
    for key, conf in settings:
        value = spark.conf.get(conf, None)
        if value:
            props[key] = value
    return url, props, spark.conf.get(JDBC_MODE_CONF, APPEND)

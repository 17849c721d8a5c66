"""Point Spark's Hadoop file system at an S3-compatible object store.

Paths like ``s3a://bucket/prefix`` then work for every reader and writer.
Credentials come from the standard ``AWS_ACCESS_KEY_ID`` /
``AWS_SECRET_ACCESS_KEY`` environment variables, never from source code.
The ``hadoop-aws`` connector must be on the classpath for ``s3a://`` paths.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def object_store_conf(endpoint: str, path_style: bool = True, tls: bool = False,
                      environ: dict[str, str] | None = None) -> dict[str, str]:
    """The ``spark.hadoop.fs.s3a.*`` settings for one endpoint."""
    environ = os.environ if environ is None else environ
    conf = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(tls).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    access = environ.get("AWS_ACCESS_KEY_ID")
    secret = environ.get("AWS_SECRET_ACCESS_KEY")
    if access and secret:
        conf["spark.hadoop.fs.s3a.access.key"] = access
        conf["spark.hadoop.fs.s3a.secret.key"] = secret
        conf["spark.hadoop.fs.s3a.aws.credentials.provider"] = (
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider")
    return conf


def with_object_store(builder: SparkSession.Builder, endpoint: str,
                      path_style: bool = True, tls: bool = False) -> SparkSession.Builder:
    """Add the object-store settings to a session builder."""
    for key, value in object_store_conf(endpoint, path_style, tls).items():
        builder = builder.config(key, value)
    return builder

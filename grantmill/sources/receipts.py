"""Manifests that tell a restarted job whether an output directory is complete and up to date.

A manifest is written into the directory after the data, so an overwrite invalidates it.
"""

from pyspark.sql import SparkSession

from grantmill.sources.files import fingerprint, read_json, write_json

MANIFEST_FILE = "_RECEIPT.json"


def write_manifest(
    spark: SparkSession, output_dir: str, input_fingerprint: str, metadata: dict
) -> None:
    """Mark ``output_dir`` as complete, recording its input and output fingerprints and metadata."""
    manifest = {
        "made_from": input_fingerprint,
        "files": fingerprint(spark, [output_dir]),
        "facts": metadata,
    }
    write_json(spark, f"{output_dir}/{MANIFEST_FILE}", manifest)


def is_up_to_date(spark: SparkSession, output_dir: str, input_fingerprint: str) -> bool:
    """Return whether ``output_dir`` was fully built from these inputs, even if copied since."""
    manifest = read_json(spark, f"{output_dir}/{MANIFEST_FILE}")
    return bool(manifest) and manifest["made_from"] == input_fingerprint


def read_manifest(
    spark: SparkSession, output_dir: str, input_fingerprint: str
) -> dict | None:
    """Return the recorded metadata, or None if ``output_dir`` is incomplete, modified or stale."""
    manifest = read_json(spark, f"{output_dir}/{MANIFEST_FILE}")
    if not manifest or manifest["made_from"] != input_fingerprint:
        return None
    return (
        manifest["facts"]
        if manifest["files"] == fingerprint(spark, [output_dir])
        else None
    )

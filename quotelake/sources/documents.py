"""Read and write small JSON documents, such as fitted models and their evaluation reports."""

import json

from pyspark.sql import SparkSession

from quotelake.sources.files import Folder

MODEL_FILE = "model.json"
REPORT_FILE = "report.json"


def write_document(spark: SparkSession, folder: str, name: str, content: dict) -> None:
    """Write `content` to a new JSON file in `folder`. Existing files are never overwritten."""
    Folder(spark, folder).write_text(name, json.dumps(content, indent=2))


def read_document(spark: SparkSession, folder: str, name: str) -> dict:
    """Read a JSON document from `folder`."""
    return json.loads(Folder(spark, folder).read_text(name))

"""The source catalog: the monitored directories and the file name filters for each source."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlake.operators.totals import literal_rows
from eventlake.sources.archive import SCHEMAS


@dataclass(frozen=True)
class Source:
    """The files under ``url`` whose names start with ``prefix`` and end with one of ``suffixes``."""

    name: str
    url: str
    prefix: str
    suffixes: Sequence[str]
    description: str | None = None
    type: str = "directory"


def source_catalog(spark: SparkSession, sources: Iterable[Source]) -> DataFrame:
    rows = (asdict(source) | {"suffixes": list(source.suffixes)} for source in sources)
    return literal_rows(spark, rows, SCHEMAS["source_catalog"])


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog from the ``sources`` key of a JSON or YAML file. YAML requires PyYAML."""
    text = Path(path).read_text(encoding="utf-8")
    if path.endswith(".json"):
        config = json.loads(text)
    else:
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError(
                f"Install PyYAML to read {path}, or give a .json file"
            ) from error
        config = yaml.safe_load(text)
    return source_catalog(spark, (Source(**entry) for entry in config["sources"]))


def directory_sources(catalog: DataFrame) -> DataFrame:
    """Return the sources that have directory listings. Discovery skips all others."""
    return catalog.filter(col("type") == "directory")

"""Streaming jobs that process the lines of incoming catalog files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmatch.operators.changes import StoredDictionary
from shelfmatch.plans.catalogs import Catalogs
from shelfmatch.sources.lines import (
    filter_data_lines,
    parse_products,
    filter_rejected_lines,
)
from shelfmatch.sources.scratch import materialize
from shelfmatch.sources.store import BatchTable
from shelfmatch.streaming.base import StreamJob


class CatalogIngest(StreamJob):
    """Parse ``(file_name, line)`` rows into ``records`` and ``quarantine``, with a load report per file."""

    def __init__(self, catalogs: Catalogs, folder: str, dialect: str = "line"):
        super().__init__(catalogs, folder)
        self.dialect = dialect
        self.records = BatchTable(
            self.spark, f"{folder}/records", "file_name string, id string, text string"
        )
        self.quarantine = BatchTable(
            self.spark, f"{folder}/quarantine", "file_name string, line string"
        )
        self.report = self._counts_table(
            "report", "file_name string", ["n_data", "n_header", "n_malformed"]
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(parse_products(batch_df, self.dialect))
        status_flags = (
            f"int(status = '{status}') AS n_{status}"
            for status in ("data", "header", "malformed")
        )
        self.records.write(
            batch_id,
            lambda: filter_data_lines(parsed_df).select("file_name", "id", "text"),
        )
        self.quarantine.write(batch_id, lambda: filter_rejected_lines(parsed_df))
        self.report.write(
            batch_id,
            lambda: self.report.fold(parsed_df.selectExpr("file_name", *status_flags)),
        )

    def result(self) -> DataFrame:
        """Return the counts of data, header and malformed lines per file."""
        return self.report.read()


class DictionaryBuilder(StreamJob):
    """Incrementally maintain the IDF dictionary of all catalog lines received so far."""

    def __init__(self, catalogs: Catalogs, folder: str, dialect: str = "line"):
        super().__init__(catalogs, folder)
        self.dialect = dialect
        self.dictionary = StoredDictionary(
            self.spark, f"{folder}/dictionary", catalogs.stopwords
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.dictionary.add(
            batch_id, filter_data_lines(parse_products(batch_df, self.dialect))
        )

    def result(self) -> DataFrame:
        """Return ``(token, df, idf)``. Only counts are stored, so every IDF reflects the latest record count."""
        return self.dictionary.read()

"""Readers and writers for Parquet tables, published outputs, CSV and workbooks."""

from pyspark import cloudpickle

from ledger_audit.sources import xlsx_reader

# Pickle the reader by value so it ships with task closures and executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx_reader)

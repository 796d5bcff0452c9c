"""Inputs and outputs: declared extract layouts, extract readers, CSV writer and table storage."""

from staymart.sources.extracts import read_csv, read_extract, write_csv
from staymart.sources.storage import (cut_lineage, job_folder, read_table, shared_root,
                                      write_table)

__all__ = ["read_csv", "read_extract", "write_csv", "cut_lineage", "job_folder", "read_table",
           "shared_root", "write_table"]

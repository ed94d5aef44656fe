"""A ledger of calls to outside services, so that a finished call is never made again.

Each answer is a small file in a shared folder, written before the next call goes
out and found by its key.  A task that runs again, or a whole run that is started
again with the same folder, reads the answers it finds there and makes only the other calls.
At most the call that was under way when a task died is repeated.

Workers reach the folder through Arrow, so its address must be one that Arrow knows
(a mounted folder, HDFS, S3 or Google Cloud Storage).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyarrow import parquet
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Answers that a task holds before passing them on.
ROWS_AT_A_TIME = 16


class Ledger:
    """The answers below one folder."""

    def __init__(self, folder: str, schema: pa.Schema):
        address = folder.replace("s3a://", "s3://", 1)
        if address.startswith("file:"):
            address = "/" + address.removeprefix("file:").lstrip("/")
        self.files, self.root = fs.FileSystem.from_uri(address)
        self.schema = schema

    def _path(self, key: str) -> str:
        name = hashlib.sha256(key.encode("utf-8")).hexdigest()
        return f"{self.root}/{name[:3]}/{name}.parquet"

    def find(self, key: str) -> dict | None:
        path = self._path(key)
        if self.files.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with self.files.open_input_file(path) as file:
            return parquet.read_table(file).to_pylist()[0]

    def record(self, key: str, answer: dict) -> None:
        """Write an answer under another name first, so that a broken file never counts."""
        path = self._path(key)
        folder = path.rpartition("/")[0]
        draft = f"{folder}/.{uuid.uuid4().hex}"
        self.files.create_dir(folder, recursive=True)
        with self.files.open_output_stream(draft) as file:
            parquet.write_table(pa.Table.from_pylist([answer], self.schema), file)
        self.files.move(draft, path)


def recorded_calls(requests: DataFrame, key: list[str], caller_factory: Callable[[], Callable[[dict], dict]],
                   answers: StructType, folder: str) -> DataFrame:
    """One call for each row of ``requests`` that has no answer in the ledger at ``folder`` yet.

    ``caller_factory`` runs once per task; what it returns turns a row into an answer
    with the columns ``answers``.  ``key`` names the columns that tell calls apart.
    Rows are called one after another in each partition, in their order.
    """
    schema = to_arrow_schema(answers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call, ledger = caller_factory(), Ledger(folder, schema)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                found = []
                for row in batch.slice(start, ROWS_AT_A_TIME).to_pylist():
                    name = repr([row[column] for column in key])
                    answer = ledger.find(name)
                    if answer is None:
                        answer = call(row)
                        ledger.record(name, answer)
                    found.append(answer)
                yield pa.RecordBatch.from_pylist(found, schema)

    return requests.mapInArrow(run, answers)

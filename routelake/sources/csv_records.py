"""CSV records inside landed files and zip archives, decoded on the executors.

Spark's CSV reader reads files, not byte columns, and cannot open zip
members, so the bytes are decoded with ``mapInArrow``: each task walks the
files of its partition and yields Arrow batches of at most ``batch_rows``
records. Parsing rules: UTF-8 (a byte-order mark is dropped), header on the
first record, doubled-quote quoting with quoted newlines kept, blank lines
skipped, CRLF or LF line ends. Everything after the decode (missing tokens,
typing, cleaning) is Spark expressions.

The worker functions are built inside factories, so they are shipped by value
and need nothing but the standard library and pyarrow on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("member", T.StringType(), True),
    T.StructField("record_no", T.LongType(), False),
    T.StructField("n_header", T.IntegerType(), False),
    T.StructField("header", T.ArrayType(T.StringType(), False), False),
    T.StructField("fields", T.ArrayType(T.StringType(), False), False),
])

MEMBER_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType(), False),
    T.StructField("member", T.StringType(), False),
    T.StructField("n_bytes", T.LongType(), False),
    T.StructField("listed", T.BooleanType(), False),
    T.StructField("n_records", T.LongType(), True),
])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("member", T.StringType(), True),
    T.StructField("outcome", T.StringType(), False),
    T.StructField("n_records", T.LongType(), True),
])

DEFAULT_BATCH_ROWS = 4096
#: Unpacked bytes of a member that are held in memory; a longer one is checked first, then unpacked again.
HELD_BYTES = 64 * 1024 * 1024
#: ``record_no`` of the one row that stands for a CSV that cannot be read.
UNREADABLE = -1


def _csv_sources(strict: bool, held_bytes: int = HELD_BYTES):
    """A function giving (member, CSV records) for every CSV in a landed file.

    The member is null for a loose file. A CSV is checked to its end before its
    first record is given, so it yields all of its records or none: in place of
    the records stands None if the CSV, or the archive as a whole (member
    null), cannot be unpacked or, when ``strict``, is not UTF-8.
    """
    import codecs
    import csv
    import io
    import lzma
    import sys
    import zipfile
    import zlib

    damage = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, NotImplementedError, RuntimeError, OSError, ValueError)

    def checked(open_stream):
        decode = codecs.getincrementaldecoder("utf-8")().decode if strict else lambda part, final=False: None
        stream = open_stream()
        start = part = stream.read(held_bytes)
        while part:
            decode(part)
            part = stream.read(1 << 20)
            if part:
                start = None
        decode(b"", final=True)
        return open_stream() if start is None else io.BytesIO(start)

    def records(open_stream):
        csv.field_size_limit(sys.maxsize)
        try:
            stream = checked(open_stream)
        except damage:  # cut off, corrupt, encrypted, of an unknown method, or no UTF-8
            return None
        text = io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace", newline="")
        return (fields for fields in csv.reader(text) if fields)

    def sources(path, data):
        if not path.endswith(".zip"):
            yield None, records(lambda: io.BytesIO(data))
            return
        try:
            archive = zipfile.ZipFile(io.BytesIO(data))
        except damage:
            yield None, None
            return
        for info in archive.infolist():
            if "/" not in info.filename and info.filename.endswith(".csv"):
                yield info.filename, records(lambda: archive.open(info))

    return sources


def _record_decoder(batch_rows: int, report_unreadable: bool, strict: bool):
    sources = _csv_sources(strict)

    def decode(batches):
        import pyarrow as pa

        schema = pa.schema([
            pa.field("path", pa.string(), False),
            pa.field("member", pa.string()),
            pa.field("record_no", pa.int64(), False),
            pa.field("n_header", pa.int32(), False),
            pa.field("header", pa.list_(pa.field("item", pa.string(), False)), False),
            pa.field("fields", pa.list_(pa.field("item", pa.string(), False)), False),
        ])
        cols = {name: [] for name in schema.names}

        def add(*values):
            for column, value in zip(cols.values(), values, strict=True):
                column.append(value)

        def flush():
            batch = pa.RecordBatch.from_pydict(cols, schema=schema)
            for values in cols.values():
                values.clear()
            return batch

        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                for member, records in sources(path, contents[i].as_py() or b""):
                    if records is None:
                        if report_unreadable:
                            add(path, member, UNREADABLE, 0, [], [])
                        continue
                    header = None
                    for n, fields in enumerate(records):
                        header = header or fields
                        add(path, member, n, len(header), header, fields)
                        if len(cols["path"]) >= batch_rows:
                            yield flush()
        if cols["path"]:
            yield flush()

    return decode


def _member_lister():
    sources = _csv_sources(strict=False)

    def list_members(batches):
        import io
        import zipfile

        import pyarrow as pa

        schema = pa.schema([
            pa.field("archive", pa.string(), False),
            pa.field("member", pa.string(), False),
            pa.field("n_bytes", pa.int64(), False),
            pa.field("listed", pa.bool_(), False),
            pa.field("n_records", pa.int64()),
        ])
        for batch in batches:
            out = {name: [] for name in schema.names}
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                data = contents[i].as_py() or b""
                try:
                    members = zipfile.ZipFile(io.BytesIO(data)).infolist()
                except zipfile.BadZipFile:
                    continue
                counted = sources(path, data)
                for info in members:
                    out["archive"].append(path)
                    out["member"].append(info.filename)
                    out["n_bytes"].append(info.file_size)
                    listed = "/" not in info.filename and info.filename.endswith(".csv")
                    out["listed"].append(listed)
                    records = next(counted)[1] if listed else None
                    out["n_records"].append(None if records is None else max(0, sum(1 for _ in records) - 1))
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return list_members


def _outcome_finder():
    sources = _csv_sources(strict=True)

    def outcome(records):
        if records is None:
            return "damaged", None
        header = next(records, None)
        if header is None:
            return "empty", None
        n_data, long_row = 0, False
        for fields in records:
            n_data += 1
            long_row = long_row or len(fields) > len(header)
        return ("long_row", None) if long_row else ("loaded", n_data)

    def find(batches):
        import pyarrow as pa

        for batch in batches:
            contents, found = batch.column("content"), []
            for i, path in enumerate(batch.column("path").to_pylist()):
                own = [(path, member, *outcome(records)) for member, records in sources(path, contents[i].as_py() or b"")]
                found += own or [(path, None, "no_csv", None)]
            types = [pa.string(), pa.string(), pa.string(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 4, types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["path", "member", "outcome", "n_records"])

    return find


def is_archive(path: F.Column) -> F.Column:
    return path.endswith(".zip")


def csv_records(files: DataFrame, batch_rows: int = DEFAULT_BATCH_ROWS, report_unreadable: bool = False, strict: bool = False) -> DataFrame:
    """Records of the given landed files: rows whose path ends '.zip' are archives whose
    top-level '.csv' members are read; every other row is read as one CSV file.

    Output: path, member (null for loose files), record_no (0 is the header),
    n_header (header field count), header, fields (text as written). A CSV that
    cannot be unpacked gives no records and does not touch its neighbours; with
    ``report_unreadable`` it gives one row with record_no UNREADABLE (member null
    if the archive as a whole cannot be opened). Bytes that are no UTF-8 are
    replaced, or, when ``strict``, make a CSV unreadable.
    """
    return files.select("path", "content").mapInArrow(_record_decoder(batch_rows, report_unreadable, strict), RECORD_SCHEMA)


def zip_members(files: DataFrame) -> DataFrame:
    """Every member of every archive among ``files``: archive, member, n_bytes (uncompressed), listed, n_records.

    ``listed`` says whether the ingest reads the member; ``n_records`` counts
    the records after the header of listed members, null if one is unreadable.
    Every archive is opened once.
    """
    archives = files.where(is_archive(F.col("path"))).select("path", "content")
    return archives.mapInArrow(_member_lister(), MEMBER_SCHEMA)


def csv_outcomes(files: DataFrame) -> DataFrame:
    """What the ingest makes of every CSV of the given files: path, member, outcome and n_records.

    'damaged' (it cannot be unpacked or is not UTF-8), 'empty' (no header),
    'long_row' (a record is longer than the header) or 'loaded', with the number
    of records after the header. An archive that cannot be opened is 'damaged', one
    without a top-level '.csv' member 'no_csv', both with a null member.
    """
    return files.select("path", "content").mapInArrow(_outcome_finder(), OUTCOME_SCHEMA)


def load_outcomes(files: DataFrame, candidate: F.Column) -> DataFrame:
    """What the ingest makes of every file, the first that fits: path, outcome and n_records.

    Files that are no ``candidate`` are 'ignored' and their contents not read.
    The others get the :func:`csv_outcomes` of their CSVs together: 'damaged',
    'empty' only if all are, 'long_row', or 'loaded' with all data records.
    """
    any_of = lambda outcome: F.bool_or(F.col("outcome") == outcome)
    outcome = (
        F.when(any_of("damaged"), "damaged").when(any_of("no_csv"), "no_csv").when(F.bool_and(F.col("outcome") == "empty"), "empty")
        .when(any_of("long_row"), "long_row").otherwise("loaded")
    )
    found = csv_outcomes(files.where(candidate)).groupBy("path").agg(outcome.alias("_outcome"), F.sum("n_records").alias("_n"))
    found = found.select("path", F.col("_outcome").alias("outcome"), F.when(F.col("_outcome") == "loaded", F.col("_n")).alias("n_records"))
    ignored = files.where(~candidate).select("path", F.lit("ignored").alias("outcome"), F.lit(None).cast("long").alias("n_records"))
    return found.unionByName(ignored)

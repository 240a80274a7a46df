"""CSV files of any size, each read by as many tasks as it has byte ranges.

Spark's text reader cuts a large file into ranges at line ends, but a line end
inside quotes does not end a record. So each range first says how quoting would
leave it if it began outside or inside quotes. Carrying that through a file in
order tells where every range truly begins, and only then the ranges are parsed. A
record that crosses into other ranges leaves a fragment in each, and the
fragments are joined by the range in which the record began.

The worker functions are built inside factories, so they are shipped by value
and need nothing but the standard library and pyarrow on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.operators.joins import DEFAULT_BROADCAST_BYTES, join_dimension, measure
from routelake.session import written_once

CARRY_SCHEMA = "path string, start long, from_outside int, from_inside int"
RANGE_SCHEMA = "path string, start long, record_start long, ends_inside boolean"
PIECE_SCHEMA = "path string, start long, no long, fields array<string>, record_start long, fragment string"
# How a range leaves quoting: outside quotes, inside a record that it began, inside the record it began in.
OUTSIDE, NEW_RECORD, SAME_RECORD = 0, 1, 2


def csv_lines(spark: SparkSession, uri: str, file_glob: str = "*.csv") -> DataFrame:
    """Lines of all files below ``uri`` whose name matches: path (with %-escapes), start (of the byte range) and line.

    Names that begin with '_' or '.' are skipped, like in every Hadoop listing.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", file_glob).option("lineSep", "\n").text(uri)
    path, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    return text.select(path.alias("path"), start.alias("start"), F.col("value").cast("binary").alias("line"))


def plain_path(path: Column) -> Column:
    """The path of a file as named in storage; file metadata gives it with %-escapes."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _quoting():
    """A function telling whether a line leaves us inside quotes, by the rules of the csv module."""

    def ends_inside(line, inside):
        at = 0
        while True:
            if inside:
                at = line.find(b'"', at)
                if at < 0:
                    return True
                if line[at + 1 : at + 2] == b'"':
                    at += 2
                    continue
            elif line[at : at + 1] == b'"':
                inside, at = True, at + 1
                continue
            inside, at = False, line.find(b",", at)
            if at < 0:
                return False
            at += 1

    return ends_inside


def _ranges():
    """A function grouping batches of lines into (path, start, more, lines) for every byte range, without holding its lines."""
    from itertools import chain, groupby

    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    field = r'(?:"(?:[^"\r]|"")*"|[^",\r]*)'
    # Lines that are whole records if they begin outside quotes, and lines that leave quoting as it is.
    patterns = {"records": rf"^{field}(?:,{field})*\r?$", "no quotes": '^[^"]*$'}

    class Lines:
        """The lines of a range in order, taken one by one or many of a kind at once."""

        def __init__(self, chunks):
            self.chunks, self.chunk, self.at = chunks, pa.array([], pa.binary()), 0

        def _has_next(self):
            while self.at == len(self.chunk):
                self.chunk, self.at, self.texts, self.others = next(self.chunks, None), 0, None, {}
                if self.chunk is None:
                    self.chunk = pa.array([], pa.binary())
                    return False
            return True

        def __iter__(self):
            return self

        def __next__(self):
            if not self._has_next():
                raise StopIteration
            if self.texts is None:
                self.texts = self.chunk.to_pylist()
            self.at += 1
            return self.texts[self.at - 1]

        def _until(self, kind):
            if kind not in self.others:
                fits = pc.match_substring_regex(self.chunk, patterns[kind])
                self.others[kind] = np.flatnonzero(~fits.to_numpy(zero_copy_only=False))
            others = self.others[kind]
            n = np.searchsorted(others, self.at)
            return int(others[n]) if n < len(others) else len(self.chunk)

        def has(self, kind, least=1):
            return self._has_next() and self._until(kind) >= self.at + least

        def take(self, kind):
            """The next lines that are of that kind, as far as they are at hand."""
            start, self.at = self.at, self._until(kind)
            return self.chunk.slice(start, self.at - start)

    def parts(batches):
        for batch in batches:
            *keys, lines = batch.columns
            if not len(lines):
                continue
            ends = [tuple(key[n].as_py() for key in keys) for n in (0, len(lines) - 1)]
            if ends[0] == ends[1]:  # ranges follow one another, so all lines are of one
                yield ends[0], lines
                continue
            at = 0
            for key, rows in groupby(zip(*(key.to_pylist() for key in keys), strict=True)):
                n = sum(1 for _ in rows)
                yield key, lines.slice(at, n)
                at += n

    def ranges(batches):
        for (path, start, *more), rows in groupby(parts(batches), key=lambda part: part[0]):
            chunks = (lines for _, lines in rows)
            yield path, start, more, Lines(_without_mark(chunks) if start == 0 else chunks)

    def _without_mark(chunks):
        first = next(chunks)
        return chain([pa.array([first[0].as_py().removeprefix(b"\xef\xbb\xbf")], pa.binary()), first.slice(1)], chunks)

    return ranges


def _carrier():
    ends_inside, ranges = _quoting(), _ranges()

    def carry(batches):
        import pyarrow as pa

        for path, start, _, lines in ranges(batches):
            outside, inside, left = False, True, False
            while True:
                kind = "no quotes" if outside or inside else "records"
                while lines.has(kind):
                    lines.take(kind)
                line = next(lines, None)
                if line is None:
                    break
                outside, inside = ends_inside(line, outside), ends_inside(line, inside)
                left = left or not inside
            from_inside = OUTSIDE if not inside else NEW_RECORD if left else SAME_RECORD
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([start]), pa.array([int(outside)], pa.int32()), pa.array([from_inside], pa.int32())],
                names=["path", "start", "from_outside", "from_inside"],
            )

    return carry


def _folder():
    def fold(batches):
        import pyarrow as pa

        path = record_start = None
        for batch in batches:
            found = []
            for own, start, from_outside, from_inside in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if own != path:
                    path, record_start = own, None
                began = record_start
                state = from_outside if began is None else from_inside
                if state != SAME_RECORD:
                    record_start = start if state == NEW_RECORD else None
                if began is not None or record_start is not None:
                    found.append((path, start, began, record_start is not None))
            columns = list(zip(*found)) or [()] * 4
            types = [pa.string(), pa.int64(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["path", "start", "record_start", "ends_inside"])

    return fold


def _csv_rows():
    import csv
    import io
    import sys

    def rows(lines, held, stop=lambda: False):
        """Records of lines; ``held`` gets the lines of the record that was given last.

        Between two lines that belong to different records, ``stop`` may end the reading.
        """
        csv.field_size_limit(sys.maxsize)
        read, within = [], False

        def feed():
            nonlocal within
            for line in lines:
                text = line.decode("utf-8", "replace") + "\n"
                read.append(text)
                if "\r" in text[:-2]:  # a lone carriage return ends a line as well
                    within = True
                    yield from io.StringIO(text, newline="")
                    within = False
                else:
                    yield text

        for fields in csv.reader(feed()):
            held[:] = read
            read.clear()
            if fields:
                yield fields
            if not within and stop():
                return

    return rows


def _record_splitter():
    """A function splitting lines that are records each into their fields, as an Arrow list column."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc
    from pyarrow import csv

    csv_rows = _csv_rows()

    def split(lines):
        if not lines[0].as_py().startswith(b"\xef\xbb\xbf"):  # Arrow would drop the mark
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines), b"\n")[0].as_buffer()
            most = pc.max(pc.count_substring(lines, ",")).as_py() + 1
            try:
                table = csv.read_csv(
                    pa.BufferReader(text), csv.ReadOptions(use_threads=False, block_size=text.size + 1, autogenerate_column_names=True),
                    convert_options=csv.ConvertOptions(column_types={f"f{n}": pa.string() for n in range(most)}, strings_can_be_null=False),
                )
            except pa.ArrowInvalid:  # records of different lengths, only blank lines, or no UTF-8
                pass
            else:
                n, width = table.num_rows, table.num_columns
                by_column = pa.concat_arrays([chunk for column in table.columns for chunk in column.chunks])
                by_row = by_column.take(pa.array(np.arange(n * width).reshape(width, n).T.ravel()))
                return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), by_row)
        return pa.array(list(csv_rows(lines.to_pylist(), [])), pa.list_(pa.string()))

    return split


def _parser(batch_rows: int):
    ends_inside, ranges, csv_rows, split = _quoting(), _ranges(), _csv_rows(), _record_splitter()
    least = 32  # for fewer lines, setting up the splitter takes longer than it saves

    def pieces(start, record_start, open_end, lines):
        """List columns of many records, single records (fields, None, None), and fragments (None, start of the record, text)."""
        if record_start is not None:
            fragment, inside = [], True
            for line in lines:
                fragment.append(line.decode("utf-8", "replace") + "\n")
                inside = ends_inside(line, inside)
                if not inside:
                    break
            yield None, record_start, "".join(fragment)
            if inside:
                return
        many = lambda: lines.has("records", least)
        held, last, more = [], None, True
        while more:
            while many():
                yield split(lines.take("records"))
            for fields in csv_rows(lines, held, many):
                if last is not None:
                    yield last, None, None
                last = fields
            more = many()
            if last is not None:
                yield (None, start, "".join(held)) if open_end and not more else (last, None, None)
                last = None

    def parse(batches):
        import numpy as np
        import pyarrow as pa

        names = ["path", "start", "no", "fields", "record_start", "fragment"]
        types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.string()]
        out = []

        def flush():
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types, strict=True)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        for path, start, (record_start, open_end), lines in ranges(batches):
            no = 0
            for piece in pieces(start, record_start, open_end, lines):
                if isinstance(piece, pa.Array):
                    if out:
                        yield flush()
                    n = len(piece)
                    numbers = pa.array(np.arange(no, no + n))
                    yield pa.RecordBatch.from_arrays([pa.repeat(path, n), pa.repeat(start, n), numbers, piece, pa.nulls(n, types[4]), pa.nulls(n, types[5])], names=names)
                    no += n
                    continue
                fields, began, fragment = piece
                begins_here = fields is not None or began == start
                out.append((path, start, no if begins_here else None, fields, began, fragment))
                no += begins_here
                if len(out) >= batch_rows:
                    yield flush()
        if out:
            yield flush()

    return parse


def _fragment_parser():
    csv_rows = _csv_rows()

    def parse(batches):
        import pyarrow as pa

        for batch in batches:
            texts = batch.column("text").to_pylist()
            fields = [next(csv_rows([text.removesuffix("\n").encode()], []), None) for text in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(fields, pa.list_(pa.string()))], names=["path", "start", "no", "fields"])

    return parse


def split_csv_records(lines: DataFrame, batch_rows: int = 4096, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Records of the CSV files whose lines :func:`csv_lines` gives, in the columns of ``csv_records``.

    ``record_no`` is 0 for the header and grows in file order, though not by
    one. Files without a record give none. The files are read twice; the
    records are written to the shared folder.
    """
    carries = lines.mapInArrow(_carrier(), CARRY_SCHEMA)
    crossed = carries.repartition("path").sortWithinPartitions("path", "start").mapInArrow(_folder(), RANGE_SCHEMA).checkpoint()
    edges = crossed.select(F.col("path").alias("_path"), F.col("start").alias("_start"), "record_start", "ends_inside")
    near = (lines["path"] == edges["_path"]) & (lines["start"] == edges["_start"])
    size = measure(edges)
    if size.rows == 0:
        placed = lines.withColumns({"record_start": F.lit(None).cast("long"), "ends_inside": F.lit(False)})
    elif size.fits(broadcast_bytes):  # a broadcast leaves the lines in order
        placed = lines.join(F.broadcast(edges), near, "left")
    else:
        numbered = lines.withColumn("_no", F.monotonically_increasing_id())
        near = (numbered["path"] == edges["_path"]) & (numbered["start"] == edges["_start"])
        placed = numbered.join(edges, near, "left").repartition("path", "start").sortWithinPartitions("path", "start", "_no")
    ordered = placed.select("path", "start", "record_start", F.coalesce("ends_inside", F.lit(False)).alias("ends_inside"), "line")
    pieces = written_once(ordered.mapInArrow(_parser(batch_rows), PIECE_SCHEMA), "split-csv")

    fragments = pieces.where("fragment is not null").groupBy("path", F.col("record_start").alias("start")).agg(
        F.max("no").alias("no"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "fragment"))), lambda f: f["fragment"]), "").alias("text")
    )
    joined = fragments.mapInArrow(_fragment_parser(), "path string, start long, no long, fields array<string>")
    records = pieces.where("fields is not null").select("path", "start", "no", "fields").unionByName(joined)
    firsts = records.where("no = 0").groupBy(F.col("path").alias("_path")).agg(F.min(F.struct("start", "fields")).alias("first"))
    headers = firsts.select("_path", plain_path(F.col("_path")).alias("_name"), F.col("first.start").alias("_start"), F.col("first.fields").alias("header"))
    known = join_dimension(records, headers, "path", "_path", measure(headers).fits(broadcast_bytes))
    is_header = (F.col("start") == F.col("_start")) & (F.col("no") == 0)
    return known.select(
        F.col("_name").alias("path"), F.lit(None).cast("string").alias("member"), F.when(is_header, 0).otherwise(F.col("start") + F.col("no") + 1).alias("record_no"),
        F.size("header").alias("n_header"), "header", "fields",
    )

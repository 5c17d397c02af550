"""Records of delimited text from single lines, where a quoted field may hold line breaks.

A line break belongs to a field while the number of quotes before it in the file is odd. A running count of
the lines with an odd number of quotes tells this for every line, so a large file is cut anywhere and read by
many tasks; only the lines of a record that really runs over several lines are brought together.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.operators.numbering import running_total


def assemble_records(lines: DataFrame, order: list[str], file: str = "source_file") -> DataFrame:
    """Records from ``text`` lines of each file; of several lines joined by line feeds, ``order`` is that of the first.

    A carriage return at the end of a line is dropped. A quote that is never closed makes the rest of its
    file one record.
    """
    text = F.regexp_replace("text", "\r$", "")
    counted = lines.select(file, *order, text.alias("text")).withColumn("odd", F.regexp_count("text", F.lit('"')) % 2)
    numbered = running_total(counted, [F.col(c).asc() for c in order], [file], weight="odd", out="upto", nullable_groups=False)
    inside = (F.col("upto") - F.col("odd")) % 2 == 1
    several = inside | (F.col("odd") == 1)
    single = numbered.filter(~several).select(file, *order, "text")
    pieces = F.array_sort(F.collect_list(F.struct(*order, "text")))
    joined = (numbered.filter(several)
              .groupBy(file, F.when(inside, F.col("upto") - F.col("odd")).otherwise(F.col("upto")).alias("record"))
              .agg(pieces.alias("pieces")))
    return single.unionByName(joined.select(file, *[F.get("pieces", F.lit(0))[c].alias(c) for c in order],
                                            F.array_join("pieces.text", "\n").alias("text")))


def split_fields(record: Column, sep: str = ",") -> Column:
    """The fields of a record: separators inside quotes do not count, a doubled quote inside quotes is one quote."""
    closed = F.when(F.regexp_count(record, F.lit('"')) % 2 == 1, F.concat(record, F.lit('"'))).otherwise(record)
    mark = re.escape(sep)
    fields = F.regexp_extract_all(F.concat(F.lit(sep), closed), F.lit(rf'{mark}((?:[^"{mark}]++|"[^"]*+")*+)'), 1)

    def plain(field: Column) -> Column:
        # Between two quotes that follow each other inside a quoted part lies an empty piece.
        pieces = F.split(field, '"')
        read = F.transform(pieces, lambda p, i: F.when(
            (p == "") & (i > 0) & (i % 2 == 0) & (i < F.size(pieces) - 1), F.lit('"')).otherwise(p))
        return F.when(F.contains(field, F.lit('"')), F.array_join(read, "")).otherwise(field)

    quoted = F.contains(record, F.lit('"'))
    return F.when(quoted, F.transform(fields, plain)).otherwise(F.split(record, mark))

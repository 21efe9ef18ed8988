"""Small derived tables that several joins of one job read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.session import fresh_path

# Words that a set of numbers is marked in: the most rows that a table of marks has.
WORDS = 1 << 20


def stored(df: DataFrame, job: str = "lookups") -> DataFrame:
    """`df` written to the shared folder and read back.

    Its joins then neither compute it again nor guess its size: the planner knows the
    bytes and broadcasts it or shuffles both sides.
    """
    path = fresh_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_numbers(numbers: DataFrame) -> DataFrame:
    """The numbers that several rows of a one-column table hold, once each.

    Nearly all are single, so rows are dealt to tasks before they are counted: counted where they
    are read, each task would keep all of its own in memory.
    """
    column = numbers.columns[0]
    tasks = int(numbers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return numbers.repartition(tasks, column).groupBy(column).agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1").select(column)


def _word_and_mark(number: str):
    """One of the words for a hashed number, and three bits of that word."""
    value = F.col(number)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(value, shift).bitwiseAND(63).cast("int")) for shift in (20, 26, 32)]
    return value.bitwiseAND(WORDS - 1), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])


def split_by_numbers(df: DataFrame, number: str, numbers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose hashed `number` is not in the one-column table `numbers`, and those where it may be.

    The numbers are marked as bits in a table of bounded size, which every task gets, so rows are
    never shuffled to be compared with them, however many there are. Other numbers may have the
    same bits: the second table then holds their rows too.
    """
    word, mark = _word_and_mark(numbers.columns[0])
    marks = stored(numbers.select(word.alias("__word"), mark.alias("mark")).groupBy("__word").agg(F.bit_or("mark").alias("__marks")))
    word, mark = _word_and_mark(number)
    looked_up = df.withColumn("__word", word).join(F.broadcast(marks), "__word", "left")
    held = F.coalesce(F.col("__marks").bitwiseAND(mark) == mark, F.lit(False))
    return tuple(looked_up.where(rows).select(*df.columns) for rows in (~held, held))


def split_repeated(df: DataFrame, key) -> tuple[DataFrame, DataFrame]:
    """Rows whose key no other row has, and those whose key may occur again (nulls compare equal).

    Only a number made of each key is shuffled. Different keys may be taken for one another, so the
    second table holds every repeated key whole, and now and then a single one.
    """
    numbered = df.withColumn("__number", F.xxhash64(*key))
    parts = split_by_numbers(numbered, "__number", repeated_numbers(numbered.select("__number")))
    return tuple(part.select(*df.columns) for part in parts)

"""Prefix tree of rebuilt conversations, found by fingerprints that can be put together.

A rebuilt conversation is the head of one stored conversation followed by the rest of another.
The fingerprint of a list of turns is a polynomial in the turns' hashes, so that of a rebuilt
one follows from those of its two parts; the rebuilt texts are never written down.

Each turn is referred to by the SHA-256 of its role and text.  Lists that share a fingerprint
form a node only if the references of their last turns agree too, on every level, which makes
the lists equal.  Should any node fail that, all fingerprints are taken anew with another seed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import materialize

#: Two primes below 2**31, so that products fit a long, and a base for the polynomials of each.
PRIMES, BASES = (2147483647, 2147483629), (1103515245, 1566083941)

_NODE = ["depth", "print"]

#: Ids that agree in all but this many low bits are joined to one text.
_ID_PART_BITS = 12


def _power(base: int, prime: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo ``prime`` for exponents below 2**32, by repeated squaring."""
    result = F.lit(1).cast("long")
    for bit in range(32):
        factor = F.when(F.shiftright(exponent, bit) % 2 == 1, F.lit(pow(base, 1 << bit, prime))).otherwise(F.lit(1))
        result = result * factor % prime
    return result


def _joined(first: Column, second: Column) -> Column:
    """Both residues of a fingerprint in one number."""
    return F.shiftleft(first, 31) + second


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``pos`` (from 1 on), ``ref``, ``chars`` and ``last`` (whether it ends the conversation) of every turn."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    ref = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), ref.alias("ref"), F.char_length(text).cast("long").alias("chars"))
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("pos"), "ref", "chars",
                        F.lead("conv_id").over(order).isNull().alias("last"))


def rebuilt_prefixes(turns: DataFrame, base: Column, head: Column, longest_head: int, seed: int) -> DataFrame:
    """One row for each rebuilt conversation and depth: ``conv_id``, ``depth``, ``print``, ``parent``, ``ref``, ``chars``, ``ends``.

    A rebuilt conversation has the first ``head`` turns of the conversation ``base``, as far as
    there are any, and then its own turns after its first ``head``.
    """
    terms = [F.pmod(F.xxhash64(F.lit(seed + i), "ref"), F.lit(prime)) * _power(b, prime, F.col("pos")) % prime
             for i, (prime, b) in enumerate(zip(PRIMES, BASES))]
    turns = turns.select("*", base.alias("base"), head.alias("head"), terms[0].alias("t0"), terms[1].alias("t1"))
    so_far = Window.partitionBy("conv_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    own = F.col("pos") > F.col("head")
    turns = turns.select("*", *(F.sum(F.col(t)).over(so_far).alias(f"all_{t}") for t in ("t0", "t1")),
                         *(F.sum(F.when(own, F.col(t)).otherwise(0)).over(so_far).alias(f"own_{t}") for t in ("t0", "t1")))
    step = F.struct("pos", *((F.col(f"all_{t}") % p).alias(t) for t, p in zip(("t0", "t1"), PRIMES)),
                    F.col("t0").alias("last0"), F.col("t1").alias("last1"), "ref", "chars")
    heads = turns.where((F.col("pos") <= longest_head) & (F.col("conv_id") == F.col("base"))).groupBy("base").agg(
        F.array_sort(F.collect_list(step)).alias("steps")).withColumnRenamed("base", "base_id")

    joined = turns.join(heads, F.col("base") == F.col("base_id"), "left").withColumn(
        "taken", F.slice(F.coalesce("steps", F.array().cast(heads.schema["steps"].dataType)), F.lit(1), F.col("head").cast("int")))
    length = F.size("taken").cast("long")
    joined = joined.withColumn("shift", F.col("head") - length)

    # Turns behind a head that is too short move up, which divides their part by a power of the base.
    prints, parents = [], []
    for t, prime, b in zip(("t0", "t1"), PRIMES, BASES):
        up = _power(pow(b, -1, prime), prime, F.col("shift"))
        before = F.coalesce(F.try_element_at("taken", F.lit(-1))[t], F.lit(0))
        now = (before + F.col(f"own_{t}") % prime * up) % prime
        prints.append(now)
        parents.append(F.pmod(now - F.col(t) * up % prime, F.lit(prime)))
    none = F.lit(None)

    def entry(depth, print_, parent, ref, chars, ends) -> Column:
        return F.struct(depth.alias("depth"), print_.alias("print"), parent.alias("parent"), ref.alias("ref"), chars.alias("chars"), ends.alias("ends"))

    own_entry = entry(F.col("pos") - F.col("shift"), _joined(*prints), _joined(*parents), F.col("ref"), F.col("chars"), F.col("last"))
    root = entry(F.lit(0).cast("long"), F.lit(0).cast("long"), none.cast("long"), none.cast("binary"), F.lit(0).cast("long"), ~own & (length == 0))
    from_head = F.transform("taken", lambda s: entry(
        s["pos"], _joined(s["t0"], s["t1"]),
        _joined(F.pmod(s["t0"] - s["last0"], F.lit(PRIMES[0])), F.pmod(s["t1"] - s["last1"], F.lit(PRIMES[1]))),
        s["ref"], s["chars"], ~own & (s["pos"] == length)))
    # The last turn of a conversation also brings the root and the head.
    entries = F.concat(F.when(own, F.array(own_entry)).otherwise(F.array().cast(f"array<{_ENTRY}>")),
                       F.when(F.col("last"), F.concat(F.array(root), from_head)).otherwise(F.array().cast(f"array<{_ENTRY}>")))
    return joined.select("conv_id", F.inline(entries))


_ENTRY = "struct<depth:bigint,print:bigint,parent:bigint,ref:binary,chars:bigint,ends:boolean>"


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, read as a stream of parts sorted by node and id."""
    key, digest = None, None
    for batch in batches:
        done = []
        for depth, print_, ids in zip(*(batch[name].to_pylist() for name in (*_NODE, "ids"))):
            if key == (depth, print_):
                digest.update(b"," + ids.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = (depth, print_), hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if key:
        yield _digest_rows([(*key, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = {"end_depth": pa.int64(), "end_print": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def prefix_tree(conversations: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """One row per distinct list of first turns of the rebuilt conversations, the empty one included.

    ``base`` and ``head`` are computed from ``conv_id``: a conversation is rebuilt from the first
    ``head`` turns (``longest_head`` at most) of the conversation ``base`` and its own later turns.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (characters that members need not store again,
    over the whole subtree) and ``ends_sha256`` (digest of the ids of the members that end there).

    Turns are ordered by ``turn``, nulls first, and then by role and text.  A null role or text is
    empty.  Rows without a ``conv_id`` are ignored; repeated rows are repeated turns.  Other columns
    are ignored.  An empty table has no nodes.
    """
    turns = materialize(numbered_turns(conversations))
    for seed in count(step=len(PRIMES)):
        members = materialize(rebuilt_prefixes(turns, base, head, longest_head, seed))
        nodes = materialize(members.groupBy(*_NODE).agg(
            F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
            F.every("ends").alias("is_leaf"), (F.min("ref") != F.max("ref")).alias("differ")))
        if nodes.where("differ").isEmpty():
            break

    # A node counts at its smallest member, which is then also that of all nodes below on its path.
    # So each member adds to a node what it has to count there and further down.
    owned = nodes.select(
        F.col("owner").alias("conv_id"), "depth", F.lit(1).cast("long").alias("own"), F.col("is_leaf").cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    path = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = path.rowsBetween(Window.unboundedPreceding, 0)
    counted = members.join(owned, ["conv_id", "depth"], "left").select(
        *_NODE, "conv_id", "parent", F.lag("own").over(path).alias("child"), *(F.sum(name).over(below).alias(name) for name in ("leaf", "saved")))
    tree = counted.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), F.count("*").alias("n_convs"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(alias) for name, alias in (("child", "n_children"), ("leaf", "n_leaves"), ("saved", "saved_tokens"))))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"), F.col("owner").alias("parent_conv_id"))
    # Ids are joined in parts of limited size first, so that a node where very many end is read in few rows.
    ends = members.where("ends").groupBy(*_NODE, F.shiftright("conv_id", _ID_PART_BITS).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = ends.repartition(*_NODE).sortWithinPartitions(*_NODE, "part").mapInArrow(
        _end_digests, "end_depth long, end_print long, ends_sha256 string")
    return tree.join(parents, ["depth", "parent"], "left").join(
        ends, (F.col("depth") == F.col("end_depth")) & (F.col("print") == F.col("end_print")), "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def shared_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix tree of conversations that each begin with up to five turns of the first of their hundred."""
    conv_id = F.col("conv_id")
    return prefix_tree(spark.read.parquet(f"{folder}/conversations.parquet"), conv_id - conv_id % 100,
                       F.crc32(conv_id.cast("string")) % 6, longest_head=5)

"""Customer records that belong to the same person, found without known matches to learn from."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.text import collapse_ws, fold
from saleslake.session import write_shared

FIELDS = ("email", "cidade", "uf", "segmento")
#: How two names can agree, best first.
NAME_LEVELS = ("igual", "quase", "inicio", "primeiro", "outro")
#: Records that may share a key before it says too little to compare them for.
BLOCK_RECORDS = 50


def _plain(customers: DataFrame) -> DataFrame:
    """The comparable fields without case, accents and extra white space; empty ones are null."""
    text = lambda c: F.nullif(collapse_ws(fold(F.col(c))), F.lit("")).alias(c)
    return customers.where("cliente_id IS NOT NULL").select("cliente_id", text("nome"), *map(text, FIELDS)).distinct()


def _with_rarity(records: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Adds how surprising each value is (-ln of its share), and returns how often two values of a field agree by chance."""
    words = F.transform(F.split("nome", " "), lambda w: F.struct(F.lit("nome").alias("campo"), w.alias("valor")))
    fields = F.array(*[F.struct(F.lit(c).alias("campo"), F.col(c).alias("valor")) for c in FIELDS])
    values = records.select("id", "pessoas", F.posexplode(F.concat(fields, F.coalesce(words, F.array().cast("array<struct<campo:string,valor:string>>")))).alias("pos", "v"))
    values = values.select("id", "pessoas", "pos", "v.campo", "v.valor").where("valor IS NOT NULL")
    counts = write_shared(values.groupBy("campo", "valor").agg(F.sum("pessoas").alias("n")), "valores")
    totals = {r.campo: r for r in counts.groupBy("campo").agg(F.sum("n").alias("n"), F.sum(F.col("n").cast("double") ** 2).alias("n2")).collect()}
    total = F.coalesce(*[F.when(F.col("campo") == c, F.lit(float(r.n))) for c, r in totals.items()], F.lit(1.0))
    rare = counts.select("campo", "valor", F.log(total / F.col("n")).alias("nats"))
    found = values.join(rare, ["campo", "valor"]).groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("pos", "nats"))).alias("raro"))
    return records.join(found, "id"), {c: r.n2 / r.n**2 for c, r in totals.items()}


def _keys() -> Column:
    """Hashes of the field combinations under which a record meets others."""
    words = F.split("nome", " ")
    starts = [F.array_join(F.slice(words, 1, 1), " "), F.array_join(F.slice(words, 1, 2), " "), F.col("nome")]
    rest = F.when(F.size(words) > 1, F.concat(F.lit("- "), F.array_join(F.slice(words, 2, F.size(words)), " ")))
    places = [[], ["cidade"], ["uf", "segmento"], ["cidade", "uf", "segmento"]]
    keys = [F.when(F.col("email").isNotNull(), F.xxhash64(F.lit("email"), "email"))]
    for i, place in enumerate(places):
        for name in (*starts, rest):
            present = name.isNotNull()
            for c in place:
                present &= F.col(c).isNotNull()
            keys.append(F.when(present, F.xxhash64(F.lit(i), name, *place)))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def _candidates(records: DataFrame, block: int) -> DataFrame:
    """Pairs of records that share a key held by at most ``block`` records."""
    keyed = write_shared(records.select("id", F.explode(_keys()).alias("chave")), "chaves")
    telling = keyed.groupBy("chave").agg(F.count(F.lit(1)).alias("n")).where(F.col("n").between(2, block))
    blocks = keyed.join(telling, "chave", "left_semi").groupBy("chave").agg(F.collect_list("id").alias("ids"))
    pairs = blocks.select(F.explode("ids").alias("id_a"), "ids").select("id_a", F.explode("ids").alias("id_b"))
    return pairs.where("id_a < id_b").distinct()


def _compared(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Per pair: how the names agree, each field's agreement (null if missing) and the rarity of what agrees."""
    side = lambda s: records.select(F.col("id").alias(f"id_{s}"), F.struct("nome", *FIELDS, "raro").alias(s))
    both = pairs.join(side("a"), "id_a").join(side("b"), "id_b")
    words = {s: F.coalesce(F.split(f"{s}.nome", " "), F.array().cast("array<string>")) for s in "ab"}
    differs = F.array_position(F.zip_with(words["a"], words["b"], lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    shorter, longer = F.least(F.size(words["a"]), F.size(words["b"])), F.greatest(F.size(words["a"]), F.size(words["b"]))
    both = both.withColumn("comuns", F.when(differs == 0, longer).otherwise(differs - 1).cast("int"))
    both = both.withColumn("curto", shorter).withColumn("longo", longer)
    edits = F.levenshtein("a.nome", "b.nome")
    level = (
        F.when(F.col("curto") == 0, None)
        .when(F.col("comuns") == F.col("longo"), "igual")
        .when(edits * 5 <= F.greatest(F.length("a.nome"), F.length("b.nome")), "quase")
        .when(F.col("comuns") == F.col("curto"), "inicio")
        .when(F.col("comuns") > 0, "primeiro")
        .otherwise("outro")
    )
    first = len(FIELDS)
    # Summed over the positions of the name's words that agree; a misspelt name counts as the commoner of the two.
    rarity = lambda s, n: F.aggregate(
        F.map_values(F.map_filter(f"{s}.raro", lambda pos, _: (pos >= first) & (pos < first + n))), F.lit(0.0), lambda t, x: t + x
    )
    nats = F.when(F.col("nivel") == "quase", F.least(rarity("a", F.col("longo")), rarity("b", F.col("longo"))))
    nats = nats.otherwise(rarity("a", F.col("comuns")))
    for i, c in enumerate(FIELDS):
        nats += F.when(F.col(f"a.{c}") == F.col(f"b.{c}"), F.col("a.raro")[i]).otherwise(0.0)
    agree = [(F.col(f"a.{c}") == F.col(f"b.{c}")).alias(c) for c in FIELDS]
    return both.withColumn("nivel", level).select("id_a", "id_b", "nivel", *agree, nats.alias("nats"))


def _log_odds(found: dict, chance: dict[str, float], records: int) -> dict:
    """What each kind of agreement adds to the log odds that two records are one person's."""
    differ = lambda c: math.log((1 - found[c]) / (1 - min(chance.get(c, 0.0), 0.999)))
    weights = {c: {True: math.log(found[c]), False: differ(c)} for c in FIELDS}
    weights["nivel"] = {level: math.log(share) for level, share in found["nivel"].items()}
    return weights | {"todos": math.log(found["pares"] / (records * records / 2))}


def learn_weights(patterns: pd.DataFrame, records: int, chance: dict[str, float], rounds: int = 200) -> dict:
    """Log odds per kind of agreement, learned by expectation maximisation.

    ``patterns`` counts the compared pairs by agreement and rarity.  How often different
    people agree by chance is known from the values themselves, so only the share of
    agreement within one person's records, and the number of such pairs, are learned.
    """
    n = patterns["n"].to_numpy(float)
    rows = {c: {v: (patterns[c] == v).fillna(False).to_numpy(bool) for v in (True, False)} for c in FIELDS}
    rows["nivel"] = {v: (patterns["nivel"] == v).fillna(False).to_numpy(bool) for v in NAME_LEVELS}
    found = {"pares": records / 10, "nivel": dict.fromkeys(NAME_LEVELS, 0.2), **dict.fromkeys(FIELDS, 0.9)}
    for _ in range(rounds):
        weights = _log_odds(found, chance, records)
        odds = weights["todos"] + patterns["nats"].to_numpy(float)
        for c, kinds in rows.items():
            odds += sum(np.where(held, weights[c][v], 0.0) for v, held in kinds.items())
        match = n / (1 + np.exp(-odds))
        # One pair more of each kind keeps every share above 0 and below 1.
        share = lambda kinds, v: (match[kinds[v]].sum() + 1) / sum(match[held].sum() + 1 for held in kinds.values())
        found = {c: share(rows[c], True) for c in FIELDS}
        found |= {"nivel": {v: share(rows["nivel"], v) for v in NAME_LEVELS}, "pares": match.sum() + 1e-9}
    return _log_odds(found, chance, records)


def link_customers(customers: DataFrame, threshold: float = 0.5, block: int = BLOCK_RECORDS) -> DataFrame:
    """Pairs of customer ids judged one person, with the probability that they are.

    Names are compared word by word, the other fields for equality; a missing field counts
    neither way.  Agreement weighs more the rarer the value is.  Records meet under
    combinations of name parts and places.  A combination that more than ``block`` records
    share can't tell one of them from the others, so such records have to share a more
    telling one: the pairs to compare grow with the records, not with their square.
    Records equal in every field are compared once and each linked to the smallest id among
    them, which stands for them in links to other records.  Rows without an id, or with
    nothing to compare, are left out.
    """
    plain = write_shared(_plain(customers), "clientes")
    equal = plain.groupBy("nome", *FIELDS).agg(F.min("cliente_id").alias("id"), F.count(F.lit(1)).alias("copias"))
    # Equal records with an e-mail are copies of one; without, a common name may be many people's.
    equal = equal.withColumn("pessoas", F.when(F.col("email").isNull(), F.col("copias")).otherwise(1))
    records, chance = _with_rarity(equal)
    records = write_shared(records, "registros")
    total = records.agg(F.sum("pessoas")).first()[0] or 1
    copied = records.where("copias > 1")
    pairs = _candidates(records, block).union(copied.select("id", "id"))
    compared = write_shared(_compared(pairs, records), "pares")

    kinds = ["nivel", *FIELDS]
    # At most a few thousand kinds of pairs, however many pairs there are.
    patterns = compared.groupBy(*kinds, F.round(F.least("nats", F.lit(60.0)), 1).alias("nats")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    weights = learn_weights(patterns, total, chance)
    odds = F.col("nats") + weights["todos"]
    for c in kinds:
        odds += F.coalesce(*[F.when(F.col(c) == v, F.lit(w)) for v, w in weights[c].items()], F.lit(0.0))
    judged = compared.select("id_a", "id_b", (1 / (1 + F.exp(-odds))).alias("probabilidade")).where(F.col("probabilidade") >= threshold)

    same = [plain[c].eqNullSafe(copied[c]) for c in ("nome", *FIELDS)]
    members = plain.join(copied, same).where("cliente_id > id").select(F.col("id").alias("id_a"), F.col("cliente_id").alias("membro"))
    copies = judged.where("id_a = id_b").join(members, "id_a").select("id_a", F.col("membro").alias("id_b"), "probabilidade")
    links = judged.where("id_a < id_b").union(copies)
    return links.groupBy("id_a", "id_b").agg(F.max("probabilidade").alias("probabilidade"))

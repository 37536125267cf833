"""Map and flow reports: comunas and ports placed by coordinates, port-to-port flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions import match_key, parse_plain_decimal
from tradeflow.operators.decode import decode
from tradeflow.operators.joins import small_side
from tradeflow.plans.sql import WITH_DIMS, dict_join, label


def comuna_map(decl: DataFrame, dictionary: DataFrame, comuna_places: DataFrame) -> DataFrame:
    """CIF and quantity per importer comuna code, placed by matching the decoded name to the places.

    Match key: trimmed, lower case, accents removed.  Codes without a matching
    place, or whose place has no readable coordinates, are left out.
    """
    g = decl.where(F.col("CIF_ITEM").isNotNull()).groupBy(F.col("CODCOMUN").alias("code")).agg(
        F.sum("CIF_ITEM").alias("cif"), F.sum("CANT_MERC").alias("qty"))
    g = decode(g, "code", dictionary, "COMUNA", pad_to=5)
    places = comuna_places.select(match_key(F.col("nombre")).alias("_key"),
                                  parse_plain_decimal(F.col("latitud")).alias("lat"),
                                  parse_plain_decimal(F.col("longitud")).alias("lon"))
    places = small_side(places.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    return g.join(places, match_key(F.col("label")) == F.col("_key"), "inner").select(
        "code", "label", "cif", "qty", "lat", "lon")


_NUM = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"


def _lat(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_NUM}) THEN TRY_CAST({c} AS DOUBLE) END"


COMUNA_MAP_SQL = WITH_DIMS + f""", G AS (
  SELECT g.code, coalesce(CASE WHEN a.code IS NOT NULL THEN a.gloss ELSE b.gloss END, trim(g.code)) AS label,
    g.cif, g.qty FROM (SELECT CODCOMUN AS code, sum(CIF_ITEM) AS cif, sum(CANT_MERC) AS qty FROM L
    WHERE CIF_ITEM IS NOT NULL GROUP BY 1) g
  LEFT JOIN (SELECT code, gloss FROM D WHERE dict_name = 'COMUNA') a ON a.code = trim(g.code)
  LEFT JOIN (SELECT code, gloss FROM D WHERE dict_name = 'COMUNA') b
    ON length(trim(g.code)) < 5 AND b.code = lpad(trim(g.code), 5, '0')),
P AS (SELECT strip_accents(lower(trim(nombre))) AS k, {_lat('latitud')} AS lat, {_lat('longitud')} AS lon FROM comuna_places)
SELECT G.code, G.label, G.cif, G.qty, P.lat, P.lon FROM G JOIN P ON P.k = strip_accents(lower(trim(G.label)))
WHERE P.lat IS NOT NULL AND P.lon IS NOT NULL"""


def _port_pairs(decl: DataFrame, dictionary: DataFrame) -> DataFrame:
    """CIF by (loading label, unloading label): aggregated on codes first, then decoded and merged."""
    g = decl.where(F.col("CIF_ITEM").isNotNull()).groupBy("PTO_EMB", "PTO_DESEM").agg(F.sum("CIF_ITEM").alias("cif"))
    g = decode(g, "PTO_EMB", dictionary, "PUERTOS", out="origin_port")
    g = decode(g, "PTO_DESEM", dictionary, "PUERTOS", out="dest_port")
    return g.groupBy("origin_port", "dest_port").agg(F.sum("cif").alias("cif"))


def port_volume_map(decl: DataFrame, dictionary: DataFrame, port_places: DataFrame) -> DataFrame:
    """CIF handled per port (loading plus unloading), placed by port coordinates.

    Ports without a matching place are left out; matched ports keep null coordinates.
    """
    pairs = _port_pairs(decl, dictionary)
    both = pairs.select(F.col("origin_port").alias("port"), "cif").unionByName(
        pairs.select(F.col("dest_port").alias("port"), "cif"))
    vol = both.where(F.col("port").isNotNull()).groupBy("port").agg(F.sum("cif").alias("cif"))
    places = small_side(port_places.select(match_key(F.col("puerto")).alias("_key"),
                                           parse_plain_decimal(F.col("latitud")).alias("lat"),
                                           parse_plain_decimal(F.col("longitud")).alias("lon")))
    return vol.join(places, match_key(F.col("port")) == F.col("_key"), "inner").select("port", "cif", "lat", "lon")


_PAIRS_SQL = f"""P AS (
  SELECT {label('o', 'g.PTO_EMB')} AS origin_port, {label('d', 'g.PTO_DESEM')} AS dest_port, sum(g.cif) AS cif
  FROM (SELECT PTO_EMB, PTO_DESEM, sum(CIF_ITEM) AS cif FROM L WHERE CIF_ITEM IS NOT NULL GROUP BY 1, 2) g
  {dict_join('o', 'PUERTOS', 'g.PTO_EMB')} {dict_join('d', 'PUERTOS', 'g.PTO_DESEM')} GROUP BY 1, 2)"""

PORT_VOLUME_MAP_SQL = WITH_DIMS + ", " + _PAIRS_SQL + f""",
V AS (SELECT port, sum(cif) AS cif FROM (SELECT origin_port AS port, cif FROM P UNION ALL SELECT dest_port, cif FROM P) u
      WHERE port IS NOT NULL GROUP BY 1),
X AS (SELECT strip_accents(lower(trim(puerto))) AS k, {_lat('latitud')} AS lat, {_lat('longitud')} AS lon FROM port_places)
SELECT V.port, V.cif, X.lat, X.lon FROM V JOIN X ON X.k = strip_accents(lower(trim(V.port)))"""


def port_flows(decl: DataFrame, dictionary: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` loading-to-unloading flows by CIF, both ports known."""
    pairs = _port_pairs(decl, dictionary).where(F.col("origin_port").isNotNull() & F.col("dest_port").isNotNull())
    return pairs.orderBy(F.desc("cif"), "origin_port", "dest_port").limit(top)


PORT_FLOWS_SQL = WITH_DIMS + ", " + _PAIRS_SQL + """
SELECT origin_port, dest_port, cif FROM P WHERE origin_port IS NOT NULL AND dest_port IS NOT NULL
ORDER BY cif DESC, origin_port COLLATE "C", dest_port COLLATE "C" LIMIT 50"""


def port_flow_nodes(flows: DataFrame) -> DataFrame:
    """Nodes of the top port flows for a flow diagram: each port label once, ``node`` numbered from 0 in order
    of first appearance (flows by CIF descending, origin before destination)."""
    ranked = flows.withColumn("_r", F.row_number().over(
        Window.orderBy(F.desc("cif"), "origin_port", "dest_port")))  # at most the top-k flows
    ends = ranked.select(F.col("origin_port").alias("port"), (F.col("_r") * 2).alias("_p")).unionByName(
        ranked.select(F.col("dest_port").alias("port"), (F.col("_r") * 2 + 1).alias("_p")))
    first = ends.groupBy("port").agg(F.min("_p").alias("_p"))
    return first.select("port", (F.row_number().over(Window.orderBy("_p")) - 1).alias("node"))


PORT_FLOW_NODES_SQL = WITH_DIMS + ", " + _PAIRS_SQL + """,
FL AS (SELECT origin_port, dest_port, cif, row_number() OVER (ORDER BY cif DESC, origin_port COLLATE "C", dest_port COLLATE "C") AS r
       FROM P WHERE origin_port IS NOT NULL AND dest_port IS NOT NULL ORDER BY r LIMIT 50),
E AS (SELECT origin_port AS port, 2 * r AS p FROM FL UNION ALL SELECT dest_port, 2 * r + 1 FROM FL),
M AS (SELECT port, min(p) AS p FROM E GROUP BY port)
SELECT port, CAST(row_number() OVER (ORDER BY p) - 1 AS INTEGER) AS node FROM M"""


def port_matrix(decl: DataFrame, dictionary: DataFrame, top: int = 10) -> DataFrame:
    """Long form of the ``top`` loading x ``top`` unloading port matrix of CIF, missing cells 0.

    The destination list (``top`` labels) enters as a scalar subquery and is
    exploded per origin, so the grid never needs a cross join.
    """
    pairs = _port_pairs(decl, dictionary).where(F.col("origin_port").isNotNull() & F.col("dest_port").isNotNull())
    rows = pairs.groupBy("origin_port").agg(F.sum("cif").alias("t")).orderBy(F.desc("t"), "origin_port").limit(top)
    cols = pairs.groupBy("dest_port").agg(F.sum("cif").alias("t")).orderBy(F.desc("t"), "dest_port").limit(top)
    dests = cols.agg(F.collect_list("dest_port").alias("d"))
    grid = rows.select("origin_port").withColumn("dest_port", F.explode(dests.scalar()))
    return grid.join(pairs, ["origin_port", "dest_port"], "left").select(
        "origin_port", "dest_port", F.coalesce("cif", F.lit(0.0)).alias("cif"))


PORT_MATRIX_SQL = WITH_DIMS + ", " + _PAIRS_SQL + """,
Q AS (SELECT * FROM P WHERE origin_port IS NOT NULL AND dest_port IS NOT NULL),
RO AS (SELECT origin_port FROM Q GROUP BY 1 ORDER BY sum(cif) DESC, origin_port COLLATE "C" LIMIT 10),
CO AS (SELECT dest_port FROM Q GROUP BY 1 ORDER BY sum(cif) DESC, dest_port COLLATE "C" LIMIT 10)
SELECT RO.origin_port, CO.dest_port, coalesce(Q.cif, 0) AS cif FROM RO CROSS JOIN CO
LEFT JOIN Q ON Q.origin_port = RO.origin_port AND Q.dest_port = CO.dest_port"""

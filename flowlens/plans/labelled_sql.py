"""Reference SQL (DuckDB dialect) for the labelled-flow jobs, over views named like the tables.

The tests run these beside the Spark jobs and compare the results.
"""

NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

UNIFIED_SQL = """
SELECT DISTINCT ON (row_no) * FROM (
  SELECT row_no, 'cic' AS source, Flow_Duration::DOUBLE AS duration, Total_Fwd_Packets::DOUBLE AS fwd_pkts,
    Total_Backward_Packets::DOUBLE AS bwd_pkts, Total_Length_of_Fwd_Packets::DOUBLE AS fwd_bytes,
    Total_Length_of_Bwd_Packets::DOUBLE AS bwd_bytes, Flow_IAT_Mean::DOUBLE AS flow_iat_mean,
    Flow_IAT_Std::DOUBLE AS flow_iat_std, Protocol::VARCHAR AS protocol, Label AS label
  FROM cic_flows
  WHERE Source_File IN (SELECT Source_File FROM cic_flows GROUP BY 1 HAVING count(Label) > 0)
  UNION ALL
  SELECT row_no, 'ctu', Dur::DOUBLE, TotPkts::DOUBLE, 0.0, TotBytes::DOUBLE, SrcBytes::DOUBLE, 0.0, 0.0, Proto, Label
  FROM ctu_flows)
"""

CANONICAL_SQL = """
SELECT 'cic' AS source, row_no, Flow_Duration::DOUBLE AS duration, Total_Fwd_Packets::DOUBLE AS packets,
  Total_Length_of_Fwd_Packets::DOUBLE AS bytes, Flow_IAT_Mean::DOUBLE AS iat, Protocol::VARCHAR AS protocol,
  Timestamp::TIMESTAMP AS time, Label AS label FROM cic_flows
UNION ALL
SELECT 'ctu', row_no, Dur::DOUBLE, TotPkts::DOUBLE, TotBytes::DOUBLE, NULL::DOUBLE, Proto, StartTime::TIMESTAMP, Label
FROM ctu_flows
"""

L1 = "CASE WHEN upper({c}) LIKE '%BENIGN%' OR upper({c}) LIKE '%NORMAL%' THEN 0 ELSE 1 END"
STRICT = "CASE WHEN upper(trim({c}, ' ')) = 'BENIGN' THEN 0 ELSE 1 END"

LABEL_VALUE_COUNTS_SQL = f"""
WITH u AS ({UNIFIED_SQL}), c AS (SELECT label, count(*) AS n FROM u WHERE label IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank, label,
  CAST({L1.format(c='label')} AS INTEGER) AS label_bin, n FROM c
"""

TRAFFIC_TIMELINE_SQL = f"""
WITH r AS ({CANONICAL_SQL}),
m AS (SELECT date_trunc('minute', time) AS minute, count(*) AS flows, sum(coalesce(duration, 0)) AS volume,
        sum({L1.format(c='label')})::BIGINT AS malicious FROM r WHERE time IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM m)
SELECT g.minute, coalesce(flows, 0) AS flows, coalesce(volume, 0) AS volume, coalesce(malicious, 0) AS malicious
FROM g LEFT JOIN m USING (minute)
"""

STREAM_TIMELINE_SQL = f"SELECT * FROM ({TRAFFIC_TIMELINE_SQL}) WHERE flows > 0"

DATASET_PROFILE_SQL = """
SELECT 'cic' AS source, count(*) AS n_rows, count(*) - count(DISTINCT row_no) AS n_repeated,
  count(*) FILTER (WHERE Label = 'BENIGN') AS n_strict_benign,
  count(*) FILTER (WHERE Label = 'BENIGN') / count(*) AS benign_share,
  count(DISTINCT Label) AS n_labels, count(*) FILTER (WHERE Label IS NULL) AS n_null_labels,
  count(DISTINCT Protocol) AS n_protocols FROM cic_flows
UNION ALL
SELECT 'ctu', count(*), count(*) - count(DISTINCT row_no), count(*) FILTER (WHERE Label = 'BENIGN'),
  count(*) FILTER (WHERE Label = 'BENIGN') / count(*), count(DISTINCT Label),
  count(*) FILTER (WHERE Label IS NULL), count(DISTINCT Proto) FROM ctu_flows
"""

DISTINCT_VALUE_PREVIEW_SQL = f"""
WITH u AS ({UNIFIED_SQL}),
l AS (SELECT DISTINCT label AS value FROM u WHERE label IS NOT NULL),
p AS (SELECT DISTINCT protocol AS value FROM u WHERE protocol IS NOT NULL)
SELECT 'label' AS kind, CAST(row_number() OVER (ORDER BY value COLLATE "C") AS INTEGER) AS rank, value
FROM l QUALIFY rank <= 30
UNION ALL
SELECT 'protocol', CAST(row_number() OVER (ORDER BY value COLLATE "C") AS INTEGER) AS rank, value
FROM p QUALIFY rank <= 20
"""

LABEL_RULE_TABLE_SQL = f"""
WITH t AS (SELECT Label AS label FROM flow_uploads UNION ALL SELECT Label FROM cic_flows
           UNION ALL SELECT Label FROM ctu_flows),
c AS (SELECT label, count(*) AS n FROM t GROUP BY 1)
SELECT label, n,
  CAST({L1.format(c='label')} AS INTEGER) AS l1,
  CAST(CASE WHEN upper(trim(label, ' ')) LIKE '%BENIGN%' OR upper(trim(label, ' ')) LIKE '%NORMAL%'
              OR upper(trim(label, ' ')) = '0' THEN 0
            WHEN upper(trim(label, ' ')) LIKE '%MALICIOUS%' OR upper(trim(label, ' ')) LIKE '%ATTACK%'
              OR upper(trim(label, ' ')) = '1' THEN 1 END AS INTEGER) AS l2,
  CAST(CASE WHEN upper(label) LIKE '%BENIGN%' OR upper(label) = '0' THEN 0 ELSE 1 END AS INTEGER) AS l3,
  CAST({STRICT.format(c='label')} AS INTEGER) AS l4,
  CAST(CASE WHEN upper(label) = 'BENIGN' THEN 0 ELSE 1 END AS INTEGER) AS l5,
  CAST(coalesce(CASE WHEN regexp_matches(trim(label, ' '), {NUM}) THEN trunc(TRY_CAST(trim(label, ' ') AS DOUBLE)) END, 0)
       AS INTEGER) AS l6
FROM c
"""

STATIC_CODE = """coalesce(CASE WHEN regexp_matches(lower({c}), '^[0-9]+$') THEN TRY_CAST(lower({c}) AS BIGINT) END,
  CASE lower({c}) WHEN 'tcp' THEN 6 WHEN 'udp' THEN 17 WHEN 'icmp' THEN 1 WHEN 'rtp' THEN 5004 WHEN 'rtcp' THEN 5005
    WHEN 'arp' THEN 2054 WHEN 'ipv6-icmp' THEN 58 WHEN 'igmp' THEN 2 WHEN 'esp' THEN 50 WHEN 'gre' THEN 47
    WHEN 'rarp' THEN 0 END, 0)::BIGINT"""

PROTOCOL_CODE_TABLE_SQL = f"""
WITH t AS (SELECT Protocol AS protocol FROM flow_uploads UNION ALL SELECT Proto FROM ctu_flows
           UNION ALL SELECT Protocol::VARCHAR FROM cic_flows),
c AS (SELECT protocol, count(*) AS n FROM t GROUP BY 1),
k AS (SELECT protocol, CAST(row_number() OVER (ORDER BY protocol COLLATE "C") - 1 AS INTEGER) AS cat
      FROM c WHERE protocol IS NOT NULL)
SELECT c.protocol, n, {STATIC_CODE.format(c='c.protocol')} AS p_static,
  coalesce(CASE WHEN regexp_matches(trim(c.protocol, ' '), {NUM}) THEN TRY_CAST(trim(c.protocol, ' ') AS DOUBLE) END, 0)
    AS p_numeric,
  coalesce(k.cat, -1) AS p_category
FROM c LEFT JOIN k ON c.protocol = k.protocol
"""


def _fin(e: str) -> str:
    return f"coalesce(CASE WHEN isfinite({e}) THEN {e} END, 0)"


def _filled() -> str:
    return f"""SELECT row_no, coalesce(duration, 0) AS d, coalesce(fwd_pkts, 0) AS fp, coalesce(bwd_pkts, 0) AS bp,
  coalesce(fwd_bytes, 0) AS fb, coalesce(bwd_bytes, 0) AS bb, coalesce(flow_iat_mean, 0) AS im,
  coalesce(flow_iat_std, 0) AS isd, protocol, label FROM ({UNIFIED_SQL})"""


def _div(a: str, b: str) -> str:
    return (f"(CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) WHEN ({a}) = 0 THEN 'nan'::DOUBLE "
            f"WHEN ({a}) > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END)")


CLEAN_FLOW_FEATURES_SQL = f"""
WITH f AS ({_filled()}),
x AS (SELECT row_no, d, fp, bp, fp + bp AS tp, fb, bb, fb + bb AS tb,
  {_div('fp + bp', 'd + 1e-6')} AS pr, {_div('fb + bb', 'd + 1e-6')} AS br, {_div('fb + bb', 'fp + bp + 1e-6')} AS aps,
  {_div('fb + 1', 'bb + 1')} AS fbr,
  coalesce(CASE WHEN regexp_matches(trim(protocol, ' '), {NUM}) THEN TRY_CAST(trim(protocol, ' ') AS DOUBLE) END, 0) AS proto,
  im, isd, CASE WHEN upper(label) LIKE '%BENIGN%' OR upper(label) = '0' THEN 0 ELSE 1 END AS lb FROM f)
SELECT row_no, {_fin('d')} AS duration, {_fin('fp')} AS fwd_pkts, {_fin('bp')} AS bwd_pkts, {_fin('tp')} AS tot_pkts,
  {_fin('fb')} AS fwd_bytes, {_fin('bb')} AS bwd_bytes, {_fin('tb')} AS tot_bytes, {_fin('pr')} AS pkt_rate,
  {_fin('br')} AS byte_rate, {_fin('aps')} AS avg_pkt_size, {_fin('fbr')} AS fwd_bwd_ratio, {_fin('proto')} AS protocol,
  {_fin('im')} AS flow_iat_mean, {_fin('isd')} AS flow_iat_std, CAST(lb AS INTEGER) AS label_bin,
  CAST(CASE WHEN lb = 0 AND {_fin('d')} > 0 AND {_fin('tp')} > 0 AND {_fin('tb')} > 0 THEN 1 ELSE 0 END AS INTEGER)
    AS clean_train
FROM x
"""


def _ln1p(e: str, absolute: bool) -> str:
    v = f"abs({e})" if absolute else e
    return f"(CASE WHEN {v} > -1 THEN ln(1 + {v}) WHEN {v} = -1 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END)"


def _two_stage_select(absolute: bool) -> str:
    return f"""WITH f AS ({_filled()}),
x AS (SELECT row_no, d, im, isd, fp + bp AS tp, fb + bb AS tb, {_div('fp + bp', 'd + 1e-9')} AS pr,
  {_div('fb + bb', 'd + 1e-9')} AS br, {_div('fb + bb', 'fp + bp + 1e-9')} AS aps, {_div('fp + 1', 'bp + 1')} AS fbr,
  {STATIC_CODE.format(c='protocol')}::DOUBLE AS proto, {STRICT.format(c='label')} AS lb FROM f),
y AS (SELECT *, {_ln1p('pr', absolute)} AS lpr, {_ln1p('br', absolute)} AS lbr, {_ln1p('aps', absolute)} AS laps FROM x)"""


TWO_STAGE_FEATURES_SQL = f"""
{_two_stage_select(False)}
SELECT row_no, {_fin('d')} AS duration, {_fin('im')} AS flow_iat_mean, {_fin('isd')} AS flow_iat_std,
  {_fin('tp')} AS tot_pkts, {_fin('tb')} AS tot_bytes, {_fin('pr')} AS pkt_rate, {_fin('br')} AS byte_rate,
  {_fin('aps')} AS avg_pkt_size, {_fin('fbr')} AS fwd_bwd_ratio, {_fin('proto')} AS protocol,
  {_fin('lpr')} AS log_pkt_rate, {_fin('lbr')} AS log_byte_rate, {_fin('laps')} AS log_avg_pkt_size,
  CAST(lb AS INTEGER) AS label_bin
FROM y
"""

PER_PROTOCOL_FEATURES_SQL = f"""
{_two_stage_select(True)},
z AS (SELECT row_no, {_fin('d')} AS duration, {_fin('im')} AS flow_iat_mean, {_fin('isd')} AS flow_iat_std,
  {_fin('tp')} AS tot_pkts, {_fin('tb')} AS tot_bytes, {_fin('pr')} AS pkt_rate, {_fin('br')} AS byte_rate,
  {_fin('fbr')} AS fwd_bwd_ratio, {_fin('aps')} AS avg_pkt_size, {_fin('lpr')} AS log_pkt_rate,
  {_fin('lbr')} AS log_byte_rate, {_fin('laps')} AS log_avg_pkt_size, {_fin('proto')} AS protocol,
  CAST(lb AS INTEGER) AS label_bin FROM y),
k AS (SELECT protocol FROM z GROUP BY 1 HAVING count(*) >= 5000 AND count(*) FILTER (WHERE label_bin = 0) >= 2000)
SELECT z.*, coalesce(CAST(CAST(k.protocol AS BIGINT) AS VARCHAR), 'fallback') AS model_key
FROM z LEFT JOIN k ON z.protocol = k.protocol
"""

PROTOCOL_LABEL_COUNTS_SQL = f"""
WITH t AS ({TWO_STAGE_FEATURES_SQL})
SELECT CAST(protocol AS BIGINT) AS protocol_num, count(*) AS n, count(*) FILTER (WHERE label_bin = 0) AS n_benign,
  count(*) FILTER (WHERE label_bin = 0) / count(*) AS benign_share,
  CAST(CASE WHEN count(*) >= 5000 AND count(*) FILTER (WHERE label_bin = 0) >= 2000 THEN 1 ELSE 0 END AS INTEGER)
    AS own_model
FROM t GROUP BY 1
"""

_MEAS = ["duration", "fwd_pkts", "bwd_pkts", "tot_pkts", "fwd_bytes", "bwd_bytes", "tot_bytes", "flow_iat_mean",
         "flow_iat_std"]

FEATURE_CORRELATION_SQL = f"""
WITH u AS ({UNIFIED_SQL}),
f AS (SELECT coalesce(duration, 0) AS duration, coalesce(fwd_pkts, 0) AS fwd_pkts, coalesce(bwd_pkts, 0) AS bwd_pkts,
  coalesce(fwd_pkts, 0) + coalesce(bwd_pkts, 0) AS tot_pkts, coalesce(fwd_bytes, 0) AS fwd_bytes,
  coalesce(bwd_bytes, 0) AS bwd_bytes, coalesce(fwd_bytes, 0) + coalesce(bwd_bytes, 0) AS tot_bytes,
  coalesce(flow_iat_mean, 0) AS flow_iat_mean, coalesce(flow_iat_std, 0) AS flow_iat_std FROM u)
""" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, "
    + (f"CASE WHEN stddev_samp({x}) > 0 THEN 1.0 END" if x == y else
       f"CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 THEN corr({x}, {y}) END")
    + " AS r FROM f" for x in _MEAS for y in _MEAS)

SUMMARY_MEAN_MEDIAN_SQL = f"""
WITH r AS ({CANONICAL_SQL})
SELECT 'duration' AS measure, count(duration) AS n, avg(duration) AS mean, quantile_cont(duration, 0.5) AS median FROM r
UNION ALL SELECT 'packets', count(packets), avg(packets), quantile_cont(packets, 0.5) FROM r
UNION ALL SELECT 'bytes', count(bytes), avg(bytes), quantile_cont(bytes, 0.5) FROM r
"""

_TWO = ["duration", "flow_iat_mean", "flow_iat_std", "tot_pkts", "tot_bytes", "pkt_rate", "byte_rate",
        "avg_pkt_size", "fwd_bwd_ratio", "protocol", "log_pkt_rate", "log_byte_rate", "log_avg_pkt_size"]
_PER = ["duration", "flow_iat_mean", "flow_iat_std", "tot_pkts", "tot_bytes", "pkt_rate", "byte_rate",
        "fwd_bwd_ratio", "avg_pkt_size", "log_pkt_rate", "log_byte_rate", "log_avg_pkt_size", "protocol"]

FEATURE_VARIANCE_SCREEN_SQL = f"""
WITH p AS ({PER_PROTOCOL_FEATURES_SQL}), b AS (SELECT * FROM p WHERE label_bin = 0),
v AS (
  SELECT model_key, {', '.join(f'var_pop({c}) AS {c}' for c in _PER)} FROM b WHERE model_key <> 'fallback' GROUP BY 1
  UNION ALL
  SELECT 'fallback', {', '.join(f'var_samp({c})' for c in _PER)} FROM b),
l AS (UNPIVOT v ON {', '.join(_PER)} INTO NAME feature VALUE variance)
SELECT model_key, feature, variance, CAST(CASE WHEN variance IS NULL OR variance <= 1e-8 THEN 1 ELSE 0 END AS INTEGER)
  AS dropped FROM l
"""

ROBUST_SCALER_FIT_SQL = f"""
WITH t AS ({TWO_STAGE_FEATURES_SQL}), b AS (SELECT * FROM t WHERE label_bin = 0)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q75, CASE WHEN quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) = 0 THEN 1.0 "
    f"ELSE quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END AS scale FROM b" for c in _TWO)

BENIGN_PROFILE_SQL = f"""
WITH t AS ({TWO_STAGE_FEATURES_SQL}), b AS (SELECT * FROM t WHERE label_bin = 0)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count({c}) AS n, quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, "
    f"CASE WHEN stddev_samp({c}) IS NULL OR stddev_samp({c}) = 0 THEN 1e-9 ELSE stddev_samp({c}) END AS std FROM b"
    for c in _TWO)

ROBUST_SCALED_FEATURES_SQL = f"""
WITH t AS ({TWO_STAGE_FEATURES_SQL}), p AS ({ROBUST_SCALER_FIT_SQL}),
l AS (UNPIVOT t ON {', '.join(_TWO)} INTO NAME feature VALUE raw)
SELECT l.row_no, l.feature, l.raw, (l.raw - p.median) / p.scale AS scaled FROM l JOIN p USING (feature)
"""

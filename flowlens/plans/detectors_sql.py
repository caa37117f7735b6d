"""Reference SQL (DuckDB dialect) for the detector-score jobs, over views named like the tables."""

from flowlens.plans.labelled_sql import L1, STATIC_CODE, STRICT, TWO_STAGE_FEATURES_SQL, UNIFIED_SQL, _TWO

DISTINCT_SCORES = "SELECT DISTINCT row_no, detector, if_score, if_flag, rerank_score, scored_at FROM score_exports"

MERGED_SQL = f"""
WITH u AS ({UNIFIED_SQL}), s AS ({DISTINCT_SCORES})
SELECT u.row_no, u.source, u.duration, u.fwd_pkts, u.bwd_pkts, u.fwd_bytes, u.bwd_bytes, u.flow_iat_mean,
  u.flow_iat_std, u.protocol, u.label, s.detector,
  CASE WHEN isnan(s.if_score) THEN NULL ELSE s.if_score END AS anomaly_score, s.if_flag, s.rerank_score,
  s.scored_at::TIMESTAMP AS scored_at
FROM s JOIN u USING (row_no)
"""

CONFUSION_SQL = f"""
WITH m AS ({MERGED_SQL}),
r AS (SELECT detector, {STRICT.format(c='label')} AS actual, if_flag AS predicted FROM m WHERE if_flag IS NOT NULL),
g AS (SELECT DISTINCT detector FROM r),
c AS (SELECT detector, a.actual, p.predicted FROM g, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT c.detector, c.actual::INTEGER AS actual, c.predicted::INTEGER AS predicted, count(r.detector) AS n
FROM c LEFT JOIN r ON r.detector = c.detector AND r.actual = c.actual AND r.predicted = c.predicted
GROUP BY ALL
"""

REPORT_SQL = f"""
WITH c AS ({CONFUSION_SQL}),
w AS (SELECT detector,
  sum(n) FILTER (WHERE actual = 0 AND predicted = 0) AS tn, sum(n) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
  sum(n) FILTER (WHERE actual = 1 AND predicted = 0) AS fn, sum(n) FILTER (WHERE actual = 1 AND predicted = 1) AS tp
  FROM c GROUP BY 1),
k AS (SELECT detector, tn, fp, fn, tp, tn + fp + fn + tp AS tot,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
  CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0
  FROM w),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
  CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
  CASE WHEN tot = 0 THEN 0 ELSE (tp + tn) / tot END AS acc FROM k)
SELECT detector, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, (tn + fp)::BIGINT AS support FROM f
UNION ALL SELECT detector, '1', p1, r1, f1, (tp + fn)::BIGINT FROM f
UNION ALL SELECT detector, 'accuracy', acc, acc, acc, tot::BIGINT FROM f
UNION ALL SELECT detector, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, tot::BIGINT FROM f
UNION ALL SELECT detector, 'weighted avg',
  CASE WHEN tot = 0 THEN 0 ELSE (p0 * (tn + fp) + p1 * (tp + fn)) / tot END,
  CASE WHEN tot = 0 THEN 0 ELSE (r0 * (tn + fp) + r1 * (tp + fn)) / tot END,
  CASE WHEN tot = 0 THEN 0 ELSE (f0 * (tn + fp) + f1 * (tp + fn)) / tot END, tot::BIGINT FROM f
"""

LONG_SCORES = f"""
WITH m AS ({MERGED_SQL}),
l AS (SELECT detector, 'anomaly_score' AS score_name, {STRICT.format(c='label')} AS y, anomaly_score AS s FROM m
      UNION ALL
      SELECT detector, 'rerank_score', {STRICT.format(c='label')},
        CASE WHEN isnan(rerank_score) THEN NULL ELSE rerank_score END FROM m)
"""

ROC_AUC_SQL = LONG_SCORES + """,
g AS (SELECT detector, score_name, s, sum(y) AS p, count(*) - sum(y) AS q FROM l WHERE s IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(p) OVER (PARTITION BY detector, score_name ORDER BY s DESC) - p AS pb,
        sum(p) OVER (PARTITION BY detector, score_name) AS P_, sum(q) OVER (PARTITION BY detector, score_name) AS N_
      FROM g)
SELECT detector, score_name, max(P_)::BIGINT AS n_pos, max(N_)::BIGINT AS n_neg,
  CASE WHEN max(P_) > 0 AND max(N_) > 0 THEN sum(q * (pb + p / 2.0)) / (max(P_) * max(N_)) END AS auc
FROM c GROUP BY ALL
"""

PR_AUC_SQL = LONG_SCORES + """,
g AS (SELECT detector, score_name, s, sum(y) AS p, count(*) - sum(y) AS q FROM l WHERE s IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(p) OVER w AS tp, sum(q) OVER w AS fp, sum(p) OVER (PARTITION BY detector, score_name) AS P_
      FROM g WINDOW w AS (PARTITION BY detector, score_name ORDER BY s DESC)),
k AS (SELECT detector, score_name, s, tp / (tp + fp) AS prec, tp / P_ AS rec,
        CASE WHEN tp - p + fp - q = 0 THEN 1.0 ELSE (tp - p) / (tp - p + fp - q) END AS pp, (tp - p) / P_ AS pr
      FROM c WHERE P_ > 0),
f AS (SELECT *, 2 * prec * rec / (prec + rec + 1e-9) AS f1 FROM k)
SELECT detector, score_name, sum((rec - pr) * (prec + pp) / 2) AS pr_auc,
  arg_max(s, (f1, -s)) AS best_threshold, arg_max(f1, (f1, -s)) AS best_f1, arg_max(prec, (f1, -s)) AS best_precision,
  arg_max(rec, (f1, -s)) AS best_recall
FROM f GROUP BY ALL
"""

PRECISION_AT_K_SQL = f"""
WITH m AS ({MERGED_SQL}),
r AS (SELECT {STRICT.format(c='label')} AS y,
        row_number() OVER (ORDER BY rerank_score DESC, row_no, scored_at) AS rk
      FROM m WHERE detector = 'two_stage' AND rerank_score IS NOT NULL)
SELECT k::INTEGER AS k, count(rk)::BIGINT AS n, avg(y)::DOUBLE AS precision
FROM (VALUES (100), (500), (1000), (5000)) t(k) LEFT JOIN r ON r.rk <= t.k GROUP BY k
"""

CUTOFF_SQL = f"""
WITH s AS (SELECT detector, if_score AS v FROM ({DISTINCT_SCORES}) WHERE if_score IS NOT NULL AND NOT isnan(if_score)),
c AS (SELECT detector, count(*) AS n, quantile_cont(v, 0.85) AS cutoff FROM s GROUP BY 1)
SELECT c.detector, c.n, c.cutoff, count(*) FILTER (WHERE s.v >= c.cutoff) AS n_at_or_above
FROM c JOIN s USING (detector) GROUP BY ALL
"""

_TWO_STAGE = f"""
WITH r AS (SELECT * FROM ({DISTINCT_SCORES}) WHERE detector = 'two_stage'),
c AS (SELECT quantile_cont(if_score, 0.85) FILTER (WHERE NOT isnan(if_score)) AS cutoff FROM r),
x AS (SELECT r.*, CASE WHEN isnan(if_score) THEN NULL ELSE if_score END AS ifs,
        CASE WHEN isnan(rerank_score) THEN NULL ELSE rerank_score END AS rr, c.cutoff FROM r, c)
"""

ROW_VERDICTS_SQL = _TWO_STAGE + """
SELECT row_no, scored_at::TIMESTAMP AS scored_at, round_even(ifs, 6) AS anomaly_score,
  round_even(rr, 6) AS rerank_score,
  CASE WHEN rr >= 0.3 THEN 'Suspicious (reranker)' WHEN round_even(ifs, 6) >= cutoff THEN 'Suspicious (IF anomaly)'
       ELSE 'Benign' END AS verdict
FROM x
"""

DATASET_VERDICT_SQL = _TWO_STAGE + """,
a AS (SELECT count(*) AS n_rows, count(*) FILTER (WHERE rr >= 0.3) AS n_rerank,
        count(*) FILTER (WHERE ifs >= cutoff) AS n_if FROM x)
SELECT n_rows, (SELECT cutoff FROM c) AS cutoff, n_rerank, n_if,
  CASE WHEN n_rerank > 0 THEN 'MALWARE SUSPECTED (by reranker)'
       WHEN n_if > 0 THEN 'MALWARE SUSPECTED (by IF top anomalies)'
       ELSE 'No strong malware signals detected' END AS verdict
FROM a
"""

SUSPICIOUS_SQL = f"""
WITH v AS ({ROW_VERDICTS_SQL}), u AS ({UNIFIED_SQL}),
s AS (SELECT row_no, max((verdict = 'Suspicious (reranker)')::INTEGER) AS rr FROM v
      WHERE verdict LIKE 'Suspicious%' GROUP BY 1)
SELECT u.*, CASE WHEN s.rr = 1 THEN 'Suspicious (reranker)' ELSE 'Suspicious (IF anomaly)' END AS verdict
FROM u JOIN s USING (row_no)
"""

HOSTS_SQL = f"""
WITH v AS ({ROW_VERDICTS_SQL}),
s AS (SELECT row_no, bool_or(verdict LIKE 'Suspicious%') AS bad, max(CASE WHEN NOT isnan(rerank_score) THEN rerank_score END) AS rr
      FROM v GROUP BY 1),
f AS (SELECT DISTINCT ON (row_no) * FROM (
        SELECT row_no, Source_IP AS a, Destination_IP AS b, Timestamp AS t FROM cic_flows
        UNION ALL SELECT row_no, SrcAddr, DstAddr, StartTime FROM ctu_flows)),
e AS (SELECT row_no, t, a AS host, b AS peer, 1 AS src, (a = b)::INTEGER AS dst FROM f
      UNION ALL SELECT row_no, t, b, a, 0, 1 FROM f WHERE a IS DISTINCT FROM b)
SELECT host, count(*) AS n_flows, count(*) FILTER (WHERE bad) AS n_suspicious,
  sum(src) FILTER (WHERE bad)::BIGINT AS n_as_source, sum(dst) FILTER (WHERE bad)::BIGINT AS n_as_destination,
  count(DISTINCT peer) FILTER (WHERE bad AND peer <> host) AS n_peers, max(rr) FILTER (WHERE bad) AS max_rerank_score,
  min(t) FILTER (WHERE bad)::TIMESTAMP AS first_seen, max(t) FILTER (WHERE bad)::TIMESTAMP AS last_seen
FROM e LEFT JOIN s USING (row_no) WHERE host IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (WHERE bad) > 0
"""

ALERT_BOARD_SQL = f"""
WITH m AS ({MERGED_SQL})
SELECT (row_number() OVER (ORDER BY rerank_score DESC, anomaly_score DESC NULLS LAST, row_no, scored_at DESC) - 1)
    ::BIGINT AS top_index,
  row_no, rerank_score, anomaly_score, label, protocol, duration,
  coalesce(fwd_pkts, 0) + coalesce(bwd_pkts, 0) AS tot_pkts, coalesce(fwd_bytes, 0) + coalesce(bwd_bytes, 0) AS tot_bytes,
  scored_at
FROM m WHERE detector = 'two_stage' AND rerank_score IS NOT NULL
QUALIFY top_index < 200
"""

SCORE_HISTOGRAMS_SQL = f"""
WITH m AS ({MERGED_SQL}),
v AS (SELECT detector, {L1.format(c='label')}::INTEGER AS label_bin, anomaly_score AS x FROM m
      WHERE anomaly_score IS NOT NULL),
s AS (SELECT detector, label_bin, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
        CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY ALL),
w AS (SELECT *, (hi - lo) / 100.0 AS w FROM s),
c AS (SELECT v.detector, v.label_bin, least(floor((x - lo) / w) + 1, 100)::INTEGER AS bin, count(*) AS n
      FROM v JOIN w USING (detector, label_bin) GROUP BY ALL)
SELECT w.detector, w.label_bin, b.bin::INTEGER AS bin, lo + (b.bin - 1) * w AS lo, lo + b.bin * w AS hi,
  coalesce(c.n, 0) AS n
FROM w CROSS JOIN (SELECT range AS bin FROM range(1, 101)) b
LEFT JOIN c ON c.detector = w.detector AND c.label_bin = w.label_bin AND c.bin = b.bin
"""

PROTOCOL_EVALUATION_SQL = f"""
WITH m AS ({MERGED_SQL}),
r AS (SELECT detector, {STATIC_CODE.format(c="trim(protocol, ' ')")} AS protocol_num, {STRICT.format(c='label')} AS y,
        anomaly_score AS s, if_flag FROM m),
g AS (SELECT detector, protocol_num, s, sum(y) AS p, count(*) - sum(y) AS q FROM r WHERE s IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(p) OVER w AS tp, sum(q) OVER w AS fp, sum(p) OVER (PARTITION BY detector, protocol_num) AS P_,
        sum(q) OVER (PARTITION BY detector, protocol_num) AS N_
      FROM g WINDOW w AS (PARTITION BY detector, protocol_num ORDER BY s DESC)),
a AS (SELECT detector, protocol_num,
        CASE WHEN max(P_) > 0 AND max(N_) > 0 THEN sum(q * (tp - p + p / 2.0)) / (max(P_) * max(N_)) END AS roc_auc,
        CASE WHEN max(P_) > 0 AND max(N_) > 0 THEN sum(((tp / P_) - ((tp - p) / P_)) * ((tp / (tp + fp)) +
          CASE WHEN tp - p + fp - q = 0 THEN 1.0 ELSE (tp - p) / (tp - p + fp - q) END) / 2) END AS pr_auc
      FROM c GROUP BY ALL),
fl AS (SELECT detector, protocol_num,
        count(*) FILTER (WHERE if_flag = 1 AND y = 1) AS tp, count(*) FILTER (WHERE if_flag = 1 AND y = 0) AS fp,
        count(*) FILTER (WHERE if_flag = 0 AND y = 1) AS fn, count(if_flag) AS nf FROM r GROUP BY ALL),
fx AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS pr,
        CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS rc FROM fl),
n AS (SELECT detector, protocol_num, count(*) AS n, sum(y)::BIGINT AS n_pos FROM r GROUP BY ALL)
SELECT n.detector, n.protocol_num, n.n, n.n_pos, a.roc_auc, a.pr_auc,
  CASE WHEN nf > 0 THEN pr END AS precision, CASE WHEN nf > 0 THEN rc END AS recall,
  CASE WHEN nf > 0 THEN CASE WHEN pr + rc = 0 THEN 0 ELSE 2 * pr * rc / (pr + rc) END END AS f1
FROM n LEFT JOIN a USING (detector, protocol_num) LEFT JOIN fx USING (detector, protocol_num)
"""

TOP_ALERT_SET_SQL = f"""
WITH u AS ({UNIFIED_SQL}),
r AS (SELECT row_no, rerank_score, CASE WHEN isnan(if_score) THEN NULL ELSE if_score END AS if_score, scored_at
      FROM score_exports WHERE detector = 'two_stage' AND rerank_score IS NOT NULL),
w AS (SELECT row_no, arg_max({{'r': rerank_score, 'i': if_score}},
        (rerank_score, scored_at, coalesce(if_score, '-inf'::DOUBLE))) AS best FROM r GROUP BY 1),
b AS (SELECT row_no, best.r AS rerank_score, best.i AS if_score FROM w)
SELECT (row_number() OVER (ORDER BY b.rerank_score DESC, b.row_no) - 1)::BIGINT AS top_index, b.row_no,
  b.rerank_score, b.if_score, {STRICT.format(c='u.label')}::INTEGER AS label_bin
FROM b JOIN u USING (row_no)
QUALIFY top_index < 2000
"""

_PROFILE = f"""
p AS (SELECT feature, avg(v) AS mean, CASE WHEN stddev_samp(v) IS NULL OR stddev_samp(v) = 0 THEN 1e-9
        ELSE stddev_samp(v) END AS std
      FROM (UNPIVOT (SELECT * FROM t WHERE label_bin = 0) ON {', '.join(_TWO)} INTO NAME feature VALUE v) GROUP BY 1)
"""

ALERT_ZSCORES_SQL = f"""
WITH t AS ({TWO_STAGE_FEATURES_SQL}), a AS ({TOP_ALERT_SET_SQL}), {_PROFILE},
l AS (UNPIVOT (SELECT a.top_index, a.row_no, {', '.join('t.' + c for c in _TWO)} FROM a JOIN t USING (row_no))
      ON {', '.join(_TWO)} INTO NAME feature VALUE x),
z AS (SELECT top_index, row_no, feature, abs(x - p.mean) / p.std AS z FROM l JOIN p USING (feature))
SELECT top_index, row_no,
  list_slice(list({{'feature': feature, 'z': z}} ORDER BY z DESC, feature), 1, 10) AS top_z
FROM z GROUP BY ALL
"""

ALERT_LOF_SQL = f"""
WITH t AS ({TWO_STAGE_FEATURES_SQL}), a AS ({TOP_ALERT_SET_SQL}),
s AS (SELECT feature, quantile_cont(v, 0.5) AS med,
        CASE WHEN quantile_cont(v, 0.75) - quantile_cont(v, 0.25) = 0 THEN 1.0
             ELSE quantile_cont(v, 0.75) - quantile_cont(v, 0.25) END AS sc
      FROM (UNPIVOT (SELECT * FROM t WHERE label_bin = 0) ON {', '.join(_TWO)} INTO NAME feature VALUE v) GROUP BY 1),
l AS (UNPIVOT (SELECT a.top_index, a.row_no, {', '.join('t.' + c for c in _TWO)} FROM a JOIN t USING (row_no))
      ON {', '.join(_TWO)} INTO NAME feature VALUE x),
e AS (SELECT top_index, row_no, feature, (x - s.med) / s.sc AS v FROM l JOIN s USING (feature)),
d AS (SELECT p.top_index AS a, q.top_index AS b, sqrt(sum((p.v - q.v) * (p.v - q.v))) AS dist
      FROM e p JOIN e q ON p.feature = q.feature AND p.top_index <> q.top_index GROUP BY 1, 2),
nn AS (SELECT count(*) AS n FROM a),
kk AS (SELECT least(20, n - 1) AS k FROM nn),
k AS (SELECT d.*, row_number() OVER (PARTITION BY a ORDER BY dist, b) AS r FROM d QUALIFY r <= (SELECT k FROM kk)),
kd AS (SELECT a, max(dist) AS kdist FROM k GROUP BY a),
lrd AS (SELECT k.a, 1 / (avg(greatest(kd.kdist, k.dist)) + 1e-10) AS lrd FROM k JOIN kd ON kd.a = k.b GROUP BY k.a),
lof AS (SELECT k.a, avg(nb.lrd) / any_value(me.lrd) AS lof FROM k JOIN lrd nb ON nb.a = k.b
        JOIN lrd me ON me.a = k.a GROUP BY k.a)
SELECT a.top_index, a.row_no, lof.lof AS lof_score FROM a LEFT JOIN lof ON lof.a = a.top_index
"""

ALERT_SUMMARY_SQL = f"""
WITH top AS ({TOP_ALERT_SET_SQL}), lf AS ({ALERT_LOF_SQL})
SELECT top.top_index, top.row_no, top.rerank_score, top.if_score, lf.lof_score, top.label_bin
FROM top LEFT JOIN lf USING (top_index)
"""

SCORE_EXPORT_SQL = """
SELECT row_no, detector, if_score, if_flag, rerank_score, scored_at::TIMESTAMP AS scored_at FROM score_exports"""

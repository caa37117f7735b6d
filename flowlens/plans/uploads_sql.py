"""Reference SQL (DuckDB dialect) for the upload triage jobs, over a view named ``flow_uploads``."""

_NUM_OR_INF = r"'^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF])$'"


def _num(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (f"coalesce(CASE WHEN regexp_matches({t}, {_NUM_OR_INF}) THEN "
            f"CASE WHEN lower({t}) IN ('inf', '+inf') THEN 'inf'::DOUBLE WHEN lower({t}) = '-inf' THEN '-inf'::DOUBLE "
            f"ELSE TRY_CAST({t} AS DOUBLE) END END, 0)")


def _fin(e: str) -> str:
    return f"coalesce(CASE WHEN isfinite({e}) THEN {e} END, 0)"


def _div(a: str, b: str) -> str:
    return (f"(CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) WHEN ({a}) = 0 OR isnan({a}) THEN 'nan'::DOUBLE "
            f"WHEN ({a}) > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END)")


def _z(e: str, v: str) -> str:
    return f"(CASE WHEN ({e}) = 0 THEN {v} ELSE ({e}) END)"


def _lc(e: str) -> str:
    v = f"greatest({e}, 0)"
    return f"(CASE WHEN isnan({e}) THEN 'nan'::DOUBLE ELSE ln(1 + {v}) END)"


UPLOAD_FEATURE_MATRIX_SQL = f"""
WITH r AS (SELECT upload_row, upload_name, line_no, {_num('Duration')} AS du, {_num('Fwd_Pkts')} AS fp,
    {_num('Bwd_Pkts')} AS bp, {_num('Fwd_Bytes')} AS fb, {_num('Bwd_Bytes')} AS bb, {_num('Flow_IAT_Mean')} AS im,
    {_num('Flow_IAT_Std')} AS isd, coalesce(Protocol, '0') AS pt FROM flow_uploads),
c AS (SELECT upload_name, pt, row_number() OVER (PARTITION BY upload_name ORDER BY pt COLLATE "C") - 1 AS code
      FROM (SELECT DISTINCT upload_name, pt FROM r)),
a AS (SELECT r.*, c.code, {_z('fp + bp', '1e-9')} AS tp, {_z('fb + bb', '1e-9')} AS tb, {_z('du', '1e-9')} AS d,
      {_z('im', '1.0')} AS m FROM r JOIN c USING (upload_name, pt)),
b AS (SELECT *, {_div('tb', 'tp')} AS aps, {_div('tp', 'd')} AS pr, {_div('tb', 'd')} AS br FROM a),
e AS (SELECT *, {_div('aps', 'm')} AS sir, {_div('isd', 'm')} AS cv, {_div('br', _z('pr', '1.0'))} AS bpr FROM b)
SELECT upload_row, upload_name, line_no, {_fin('du')} AS duration, {_fin(_lc('du'))} AS log_duration,
  {_fin('fp')} AS fwd_pkts, {_fin('bp')} AS bwd_pkts, {_fin('tp')} AS tot_pkts, {_fin('fb')} AS fwd_bytes,
  {_fin('bb')} AS bwd_bytes, {_fin('aps')} AS avg_pkt_size, {_fin('pr')} AS pkt_rate, {_fin('br')} AS byte_rate,
  {_fin(_div('fp + 1.0', 'bp + 1.0'))} AS fwd_bwd_pkt_ratio, {_fin(_div('fb + 1.0', 'bb + 1.0'))} AS fwd_bwd_byte_ratio,
  {_fin('sir')} AS size_iat_ratio, {_fin('cv')} AS iat_cv, {_fin('bpr')} AS bytes_per_pkt_rate,
  {_fin(_lc('pr'))} AS log_pkt_rate, {_fin(_lc('br'))} AS log_byte_rate, {_fin(_lc('aps'))} AS log_avg_pkt_size,
  {_fin(_lc('sir'))} AS log_size_iat_ratio, {_fin(_lc('bpr'))} AS log_bytes_per_pkt_rate,
  code::DOUBLE AS protocol, {_fin('tb')} AS tot_bytes
FROM e
"""

_Q = [("pkt_rate", 0.5), ("pkt_rate", 0.95), ("byte_rate", 0.5), ("byte_rate", 0.95), ("tot_bytes", 0.5),
      ("tot_bytes", 0.95), ("duration", 0.5), ("duration", 0.95), ("iat_cv", 0.1), ("iat_cv", 0.5),
      ("fwd_bwd_byte_ratio", 0.05), ("fwd_bwd_byte_ratio", 0.95)]

UPLOAD_BATCH_QUANTILES_SQL = f"WITH m AS ({UPLOAD_FEATURE_MATRIX_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT upload_name, '{f}' AS feature, {q} AS q, quantile_cont({f}, {q}) AS value FROM m GROUP BY 1"
    for f, q in _Q)

UPLOAD_FLOW_REASONS_SQL = f"""
WITH m AS ({UPLOAD_FEATURE_MATRIX_SQL}),
q AS (SELECT upload_name, {', '.join(f"quantile_cont({f}, {q}) AS {f}_{str(q).replace('.', '_')}" for f, q in _Q)}
      FROM m GROUP BY 1),
r AS (SELECT upload_row, upload_name, line_no, list_filter([
  CASE WHEN pkt_rate >= pkt_rate_0_95 THEN 'high_pkt_rate' END,
  CASE WHEN byte_rate >= byte_rate_0_95 THEN 'high_byte_rate' END,
  CASE WHEN tot_bytes >= tot_bytes_0_95 THEN 'large_total_bytes' END,
  CASE WHEN duration >= duration_0_95 THEN 'long_duration' END,
  CASE WHEN fwd_bwd_byte_ratio >= fwd_bwd_byte_ratio_0_95 THEN 'forward_heavy_bytes'
       WHEN fwd_bwd_byte_ratio <= fwd_bwd_byte_ratio_0_05 THEN 'backward_heavy_bytes' END,
  CASE WHEN iat_cv <= iat_cv_0_1 THEN 'beacon_like_timing' END], lambda x: x IS NOT NULL) AS found
  FROM m JOIN q USING (upload_name))
SELECT upload_row, upload_name, line_no, CASE WHEN len(found) = 0 THEN ['unusual_combination'] ELSE found END AS reasons
FROM r
"""

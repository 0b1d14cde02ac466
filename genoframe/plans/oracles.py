"""Reference SQL for the jobs whose result can be stated as plain SQL.

Each constant is a DuckDB query over the stored tables, registered as views
under their own names (``sam_records``, ``contigs``, ...). It states what the
job of the same name returns, written independently of the Spark plan: plain
inequality joins instead of binned ones, a recursive CTE for the region
packing, window functions over whole contigs for island merging. The tests
run both and compare the rows.
"""

from __future__ import annotations

# ---------------------------------------------------------------- expressions


def _op_sum(cigar: str, ops: str) -> str:
    """SQL: summed length of the CIGAR operations in ``ops`` (null for a null CIGAR)."""
    return (
        f"CASE WHEN {cigar} IS NULL THEN NULL ELSE coalesce(list_sum(list_transform("
        f"regexp_extract_all({cigar}, '(\\d+)[{ops}]', 1), lambda x: x::BIGINT)), 0)::BIGINT END"
    )


def _span(cigar: str) -> str:
    return _op_sum(cigar, "MDN=X")


def _end(start: str, cigar: str) -> str:
    return f"({start} - 1 + {_span(cigar)})"


def _clip_sum(text: str) -> str:
    return f"coalesce(list_sum(list_transform(regexp_extract_all({text}, '(\\d+)[SH]', 1), lambda x: x::BIGINT)), 0)"


def _lead_clip(cigar: str) -> str:
    return _clip_sum(f"regexp_extract({cigar}, '^((?:\\d+[SH])*)', 1)")


def _trail_clip(cigar: str) -> str:
    return _clip_sum(f"regexp_extract({cigar}, '((?:\\d+[SH])*)$', 1)")


def _rank(contig: str) -> str:
    rest = f"substr({contig}, 4)"
    return (
        f"CASE WHEN upper({rest}) = 'X' THEN 25 WHEN upper({rest}) = 'Y' THEN 26 "
        f"WHEN regexp_full_match({rest}, '[0-9]+') THEN TRY_CAST({rest} AS INTEGER) END"
    )


def _max_code(qual: str) -> str:
    return f"list_max(list_transform(list_filter(string_split({qual}, ''), lambda ch: ch <> ''), lambda ch: ascii(ch)))"


# ---------------------------------------------------------------- shared CTEs

KEPT_CTE = """
kept AS (
  SELECT s.*, c.contig_idx
  FROM sam_records s JOIN contigs c ON s.contig = c.contig
  WHERE (s.flag & 4) = 0 AND c.contig_idx BETWEEN 1 AND 24
)"""

TARGETS_CTE = """
targets AS (
  SELECT contig, start + 1 AS start, "end", name FROM exome_targets WHERE "end" > start
)"""

REGIONS_CTE = (
    KEPT_CTE
    + """,
counts AS (SELECT contig_idx, count(*)::BIGINT AS n FROM kept GROUP BY contig_idx),
ordered AS (SELECT contig_idx, n, row_number() OVER (ORDER BY n DESC, contig_idx) AS k FROM counts),
walk(k, contig_idx, n, region, l1, l2, l3, l4) AS (
  SELECT 0::BIGINT, NULL::INTEGER, NULL::BIGINT, NULL::INTEGER, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT
  UNION ALL
  SELECT o.k, o.contig_idx, o.n, p.region,
    w.l1 + CASE WHEN p.region = 1 THEN o.n ELSE 0 END,
    w.l2 + CASE WHEN p.region = 2 THEN o.n ELSE 0 END,
    w.l3 + CASE WHEN p.region = 3 THEN o.n ELSE 0 END,
    w.l4 + CASE WHEN p.region = 4 THEN o.n ELSE 0 END
  FROM walk w JOIN ordered o ON o.k = w.k + 1,
  LATERAL (SELECT CASE
      WHEN w.l1 <= w.l2 AND w.l1 <= w.l3 AND w.l1 <= w.l4 THEN 1
      WHEN w.l2 <= w.l3 AND w.l2 <= w.l4 THEN 2
      WHEN w.l3 <= w.l4 THEN 3 ELSE 4 END AS region) p
),
regions AS (SELECT contig_idx, n AS n_reads, region::INTEGER AS region FROM walk WHERE k > 0)"""
)

ISLANDS_CTE = (
    KEPT_CTE
    + f""",
spans AS (SELECT contig, start, {_end("start", "cigar")} AS "end" FROM kept WHERE cigar IS NOT NULL AND start IS NOT NULL),
marked AS (
  SELECT contig, start, "end",
    CASE WHEN max("end") OVER (PARTITION BY contig ORDER BY start, "end"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 51 >= start
         THEN 0 ELSE 1 END AS opens
  FROM spans
),
labelled AS (
  SELECT *, sum(opens) OVER (PARTITION BY contig ORDER BY start, "end"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM marked
),
islands AS (
  SELECT contig, min(start) AS start, max("end") AS "end", count(*)::BIGINT AS n_reads
  FROM labelled GROUP BY contig, island
)"""
)

# Duplicate marking: read ends, pairs, winners and the losing reads.
DUPLICATES_CTE = f"""
ex AS (
  SELECT DISTINCT chunk, qname, flag & 192 AS m, contig,
    CASE WHEN (flag & 16) <> 0 THEN {_end("start", "cigar")} + {_trail_clip("cigar")}
         ELSE start - {_lead_clip("cigar")} END AS pos5,
    (flag & 16) <> 0 AS rev,
    coalesce(list_sum(list_transform(list_filter(string_split(qual, ''), lambda ch: ch <> ''),
      lambda ch: CASE WHEN ascii(ch) - 33 >= 15 THEN ascii(ch) - 33 ELSE 0 END)), 0)::BIGINT AS score,
    flag, start, mapq, cigar, mate_contig, mate_start, tlen, seq, qual
  FROM sam_records WHERE (flag & 2308) = 0
),
ends AS (
  SELECT *, coalesce(contig, '<none>') || ':' || coalesce(pos5::VARCHAR, '<none>') || ':' || rev::VARCHAR AS e
  FROM ex
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chunk, qname ORDER BY contig, pos5, rev, score) AS rn
                 FROM ends WHERE m = 64) WHERE rn = 1
),
seconds AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chunk, qname ORDER BY contig, pos5, rev, score) AS rn
                 FROM ends WHERE m = 128) WHERE rn = 1
),
pairs AS (
  SELECT f.chunk, f.qname, f.e AS e1, s.e AS e2,
    least(f.e, s.e) || '|' || greatest(f.e, s.e) AS pkey, f.score + s.score AS score
  FROM firsts f JOIN seconds s ON f.chunk = s.chunk AND f.qname = s.qname
),
pair_result AS (
  SELECT *, row_number() OVER (PARTITION BY pkey ORDER BY score DESC, chunk, qname) > 1 AS is_dup FROM pairs
),
pair_ends AS (SELECT e1 AS e FROM pairs UNION SELECT e2 FROM pairs),
lone AS (
  SELECT r.* FROM ends r WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.chunk = r.chunk AND p.qname = r.qname AND r.m IN (64, 128))
),
lone_result AS (
  SELECT l.*, (rank() OVER (PARTITION BY l.e ORDER BY l.score DESC, l.chunk, l.qname, l.m) > 1)
              OR l.e IN (SELECT e FROM pair_ends) AS is_dup
  FROM lone l
),
losers AS (
  SELECT chunk, qname, 64 AS m FROM pair_result WHERE is_dup
  UNION SELECT chunk, qname, 128 FROM pair_result WHERE is_dup
  UNION SELECT chunk, qname, m FROM lone_result WHERE is_dup
),
marked_rows AS (
  SELECT s.*,
    CASE WHEN (s.flag & 2308) = 0 AND EXISTS (
           SELECT 1 FROM losers x WHERE x.chunk = s.chunk AND x.qname = s.qname AND x.m = (s.flag & 192))
         THEN s.flag | 1024 ELSE s.flag END AS new_flag
  FROM sam_records s
)"""

KEYS_CTE = """
truth_keys AS (SELECT DISTINCT contig, pos, ref, alt FROM curated_calls WHERE contig LIKE '%chr%'),
test_keys AS (SELECT DISTINCT contig, pos, ref, alt FROM sample_calls WHERE contig LIKE '%chr%')"""

# ---------------------------------------------------------------- per job

COUNT_BY_CONTIG_SQL = f"""
WITH {KEPT_CTE}
SELECT contig_idx, count(*)::BIGINT AS n_reads FROM kept GROUP BY contig_idx
"""

ASSIGN_REGIONS_SQL = f"""
WITH RECURSIVE {REGIONS_CTE}
SELECT contig_idx, n_reads, region FROM regions
"""

REGION_BALANCE_SQL = f"""
WITH RECURSIVE {REGIONS_CTE}
SELECT region, count(*)::BIGINT AS n_contigs, sum(n_reads)::BIGINT AS n_reads FROM regions GROUP BY region
"""

ATTACH_REGION_SQL = f"""
WITH RECURSIVE {REGIONS_CTE}
SELECT k.chunk, k.qname, k.flag, k.contig_idx, k.start, r.region
FROM kept k JOIN regions r ON k.contig_idx = r.contig_idx
"""

SORT_ALIGNMENTS_SQL = f"""
WITH RECURSIVE {REGIONS_CTE}
SELECT r.region,
  row_number() OVER (PARTITION BY r.region ORDER BY k.contig_idx, k.start, k.qname, k.flag)::BIGINT AS pos_in_region,
  k.contig_idx, k.start, k.qname, k.flag
FROM kept k JOIN regions r ON k.contig_idx = r.contig_idx
"""

LOAD_ALIGNMENTS_SQL = f"""
WITH RECURSIVE {REGIONS_CTE}
SELECT k.chunk, k.qname, k.flag, k.contig, k.contig_idx, k.start, {_end("k.start", "k.cigar")} AS "end",
  k.mapq, k.cigar, r.region
FROM kept k JOIN regions r ON k.contig_idx = r.contig_idx
"""

CALLS_PER_REGION_SQL = f"""
WITH RECURSIVE {REGIONS_CTE},
lookup AS (SELECT c.contig, r.region FROM contigs c JOIN regions r ON c.contig_idx = r.contig_idx)
SELECT l.region, count(*)::BIGINT AS n_calls
FROM sample_calls s LEFT JOIN lookup l ON s.contig = l.contig
GROUP BY l.region
"""

REGION_VCF_EXPORT_SQL = f"""
WITH RECURSIVE {REGIONS_CTE},
lookup AS (SELECT c.contig, c.contig_idx, r.region FROM contigs c JOIN regions r ON c.contig_idx = r.contig_idx)
SELECT l.region,
  row_number() OVER (PARTITION BY l.region ORDER BY l.contig_idx, s.pos, s.ref, s.alt, s.contig, s.id,
                     s.qual, s."filter", s.info, s.format, s.sample)::BIGINT AS line_no,
  s.contig, s.pos, s.ref, s.alt
FROM sample_calls s JOIN lookup l ON s.contig = l.contig
"""

DETECT_QUALITY_ENCODING_SQL = f"""
SELECT chunk, max({_max_code("qual")} - 33)::INTEGER AS max_qual,
  CASE WHEN max({_max_code("qual")} - 33) > 60 THEN 'phred64' ELSE 'phred33' END AS encoding
FROM sam_records GROUP BY chunk
"""

NORMALIZE_QUALITIES_SQL = f"""
WITH enc AS (
  SELECT chunk, max({_max_code("qual")} - 33) > 60 AS p64 FROM sam_records GROUP BY chunk
),
rows AS (
  SELECT s.*, coalesce(e.p64, false) AND s.qual IS NOT NULL AS conv FROM sam_records s JOIN enc e USING (chunk)
)
SELECT chunk, qname, flag, contig, start,
  CASE WHEN conv THEN array_to_string(list_transform(list_filter(string_split(qual, ''), lambda ch: ch <> ''),
                                                     lambda ch: chr(ascii(ch) - 31)), '')
       ELSE qual END AS qual
FROM rows
WHERE NOT conv OR coalesce(list_min(list_transform(list_filter(string_split(qual, ''), lambda ch: ch <> ''),
                                                   lambda ch: ascii(ch))), 64) >= 64
"""

RECORD_COUNTS_SQL = """
SELECT s.chunk, count(*)::BIGINT AS n_rows,
  (count(*) FILTER (WHERE (s.flag & 4) = 0 AND c.contig IS NOT NULL))::BIGINT AS n_kept
FROM sam_records s
LEFT JOIN (SELECT contig FROM contigs WHERE contig_idx BETWEEN 1 AND 24) c ON s.contig = c.contig
GROUP BY s.chunk
"""

INTERVAL_SUMMARY_SQL = f"""
WITH {TARGETS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY contig ORDER BY start DESC, "end" DESC) AS rn FROM targets)
SELECT contig, count(*)::BIGINT AS n_intervals, min(start) AS first_start,
  max(CASE WHEN rn = 1 THEN "end" END) AS last_end
FROM ranked GROUP BY contig
"""

FILTER_MAPPED_SQL = f"""
WITH {KEPT_CTE}
SELECT chunk, qname, flag, contig, contig_idx, start, mapq, cigar, mate_contig, mate_start, tlen, seq, qual, tags
FROM kept
"""

WITH_COORDINATES_SQL = f"""
SELECT s.chunk, s.qname, s.flag, s.contig, c.contig_idx, s.start, s.cigar, {_end("s.start", "s.cigar")} AS "end"
FROM sam_records s LEFT JOIN contigs c ON s.contig = c.contig
"""

SET_READ_GROUP_SQL = """
SELECT chunk, qname, flag, 'GROUP1' AS rg_id, 'LIB1' AS library, 'ILLUMINA' AS platform, 'UNIT1' AS unit,
  'SAMPLE1' AS sample,
  CASE WHEN tags IS NULL OR tags = '' THEN 'RG:Z:GROUP1'
       ELSE array_to_string(list_append(list_filter(string_split(tags, chr(9)),
                                                    lambda f: split_part(f, ':', 1) <> 'RG'), 'RG:Z:GROUP1'), chr(9))
  END AS tags
FROM sam_records
"""

WITH_CONTIG_RANK_SQL = f"""
SELECT contig, pos, ref, alt, {_rank("contig")} AS rank FROM sample_calls
"""

FILTER_CALLS_SQL = """
SELECT contig, pos, ref, alt, qual, CASE WHEN qual < 30.0 THEN 'LowQual' ELSE "filter" END AS "filter"
FROM sample_calls WHERE qual >= 30.0
"""

COVERED_INTERVALS_SQL = f"""
WITH {ISLANDS_CTE}
SELECT contig, start, "end", n_reads FROM islands
"""

WRITE_BED_SQL = f"""
WITH {ISLANDS_CTE}
SELECT contig, start - 1 AS bed_start, "end" AS bed_end,
  contig || chr(9) || (start - 1)::VARCHAR || chr(9) || "end"::VARCHAR AS line
FROM islands
"""

WRITE_INTERVAL_LIST_SQL = f"""
WITH {ISLANDS_CTE}
SELECT contig || ':' || start::VARCHAR || '-' || "end"::VARCHAR AS line FROM islands
"""

INTERSECT_INTERVALS_SQL = f"""
WITH {ISLANDS_CTE}, {TARGETS_CTE}
SELECT t.contig, greatest(t.start, i.start) AS start, least(t."end", i."end") AS "end"
FROM targets t JOIN islands i
  ON t.contig = i.contig AND t.start <= i."end" AND i.start <= t."end"
"""

RESTRICT_TO_INTERVALS_SQL = f"""
WITH {KEPT_CTE}, {TARGETS_CTE},
spans AS (SELECT *, {_end("start", "cigar")} AS "end" FROM kept)
SELECT chunk, qname, flag, contig, start, "end" FROM spans r
WHERE "end" IS NOT NULL AND EXISTS (
  SELECT 1 FROM targets t WHERE t.contig = r.contig AND t.start <= r."end" AND r.start <= t."end")
"""

ON_TARGET_FRACTION_SQL = f"""
WITH {KEPT_CTE}, {TARGETS_CTE},
spans AS (SELECT *, {_end("start", "cigar")} AS "end" FROM kept),
flagged AS (
  SELECT chunk, EXISTS (SELECT 1 FROM targets t WHERE t.contig = r.contig AND t.start <= r."end"
                        AND r.start <= t."end") AS hit
  FROM spans r
)
SELECT chunk, count(*)::BIGINT AS n_kept, (count(*) FILTER (WHERE hit))::BIGINT AS n_on_target,
  (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS fraction
FROM flagged GROUP BY chunk
"""

TARGET_DEPTH_SQL = f"""
WITH {KEPT_CTE}, {TARGETS_CTE},
counted AS (SELECT contig, start, {_end("start", "cigar")} AS "end" FROM kept WHERE (flag & 2304) = 0),
dt AS (SELECT DISTINCT contig, start, "end" FROM targets)
SELECT t.contig, t.start, t."end",
  (SELECT count(*) FROM counted r WHERE r.contig = t.contig AND r.start <= t."end" AND t.start <= r."end")::BIGINT
    AS n_reads
FROM dt t
"""

INTERVAL_TARGETS_SQL = f"""
WITH {TARGETS_CTE}
SELECT contig, start, "end", name FROM targets
"""

MERGE_PADDED_INTERVALS_SQL = f"""
WITH {TARGETS_CTE},
padded AS (SELECT lower(contig) AS contig, greatest(start - 10, 1) AS start, "end" FROM targets),
marked AS (
  SELECT *, CASE WHEN max("end") OVER (PARTITION BY contig ORDER BY start, "end"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > start
                 THEN 0 ELSE 1 END AS opens
  FROM padded
),
labelled AS (
  SELECT *, sum(opens) OVER (PARTITION BY contig ORDER BY start, "end"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM marked
)
SELECT contig, min(start) AS start, max("end") AS "end" FROM labelled GROUP BY contig, grp
"""

MASK_KNOWN_SITES_SQL = """
SELECT c.contig, c.pos, c.ref, c.alt FROM sample_calls c
WHERE NOT EXISTS (
  SELECT 1 FROM known_sites k
  WHERE k.contig = c.contig AND c.pos BETWEEN k.pos AND k.pos + length(k.ref) - 1)
"""

CALLS_IN_TARGETS_SQL = f"""
WITH {TARGETS_CTE}
SELECT c.contig, c.pos, c.ref, c.alt, c.qual FROM sample_calls c
WHERE EXISTS (
  SELECT 1 FROM targets t
  WHERE t.contig = c.contig AND t.start <= c.pos + length(c.ref) - 1 AND c.pos <= t."end")
"""

PAIR_MATES_SQL = f"""
WITH prim AS (
  SELECT *, {_end("start", "cigar")} AS e, flag & 192 AS m FROM sam_records WHERE (flag & 2304) = 0
),
cand AS (
  SELECT * FROM (
    SELECT chunk, qname, m, contig, start, flag, e,
      row_number() OVER (PARTITION BY chunk, qname, m
                         ORDER BY contig NULLS LAST, start NULLS LAST, flag, e NULLS FIRST) AS rn
    FROM prim WHERE m IN (64, 128)) WHERE rn = 1
)
SELECT p.chunk, p.qname, p.flag, q.contig AS mate_contig, q.start AS mate_start,
  CASE WHEN q.flag IS NULL THEN NULL ELSE (q.flag & 16) <> 0 END AS mate_reverse,
  CASE WHEN (p.flag & 4) = 0 AND (q.flag & 4) = 0 AND p.contig = q.contig
            AND greatest(p.e, q.e) - least(p.start, q.start) + 1 IS NOT NULL
       THEN CASE WHEN p.start < q.start OR (p.start = q.start AND p.m = 64)
                 THEN greatest(p.e, q.e) - least(p.start, q.start) + 1
                 ELSE -(greatest(p.e, q.e) - least(p.start, q.start) + 1) END
       ELSE 0 END::BIGINT AS tlen
FROM prim p LEFT JOIN cand q
  ON p.chunk = q.chunk AND p.qname = q.qname AND q.m = CASE p.m WHEN 64 THEN 128 WHEN 128 THEN 64 END
"""

MARK_DUPLICATES_SQL = f"""
WITH {DUPLICATES_CTE}
SELECT chunk, qname, new_flag AS flag, contig, start FROM marked_rows
"""

DUPLICATE_RATE_BY_CHUNK_SQL = f"""
WITH {DUPLICATES_CTE}
SELECT chunk, count(*)::BIGINT AS n_examined, (count(*) FILTER (WHERE (new_flag & 1024) <> 0))::BIGINT AS n_duplicates,
  (count(*) FILTER (WHERE (new_flag & 1024) <> 0))::DOUBLE / count(*) AS fraction
FROM marked_rows WHERE (flag & 2308) = 0 GROUP BY chunk
"""

DUPLICATE_METRICS_SQL = f"""
WITH {DUPLICATES_CTE},
u AS (SELECT count(*)::BIGINT AS ur, (count(*) FILTER (WHERE is_dup))::BIGINT AS ud FROM lone_result),
p AS (SELECT count(*)::BIGINT AS rp, (count(*) FILTER (WHERE is_dup))::BIGINT AS pd FROM pair_result)
SELECT NULL::VARCHAR AS library, ur AS unpaired_reads, rp AS read_pairs, ud AS unpaired_dups, pd AS pair_dups,
  CASE WHEN ur + 2 * rp > 0 THEN (ud + 2 * pd)::DOUBLE / (ur + 2 * rp) END AS dup_fraction
FROM u, p
"""

READ_FASTQ_CTE = """
parsed AS (
  SELECT chunk, rec_no, name, seq, qual,
    split_part(name, ' ', 1) AS tok,
    CASE WHEN instr(name, ' ') > 0 THEN substr(name, instr(name, ' ') + 1) END AS cmt
  FROM fastq_reads
),
reads AS (
  SELECT chunk, rec_no,
    CASE WHEN suffix(tok, '/1') OR suffix(tok, '/2') THEN substr(tok, 1, length(tok) - 2) ELSE tok END AS qname,
    CASE WHEN suffix(tok, '/1') THEN 0 WHEN suffix(tok, '/2') THEN 1
         WHEN prefix(cmt, '1:') THEN 0 WHEN prefix(cmt, '2:') THEN 1
         ELSE (rec_no % 2)::INTEGER END::INTEGER AS mate,
    seq, qual
  FROM parsed
  WHERE length(seq) > 0 AND length(qual) = length(seq)
)"""

READ_FASTQ_SQL = f"""
WITH {READ_FASTQ_CTE}
SELECT chunk, rec_no, qname, mate, seq, qual FROM reads
"""

NORMALIZE_FASTQ_QUALITIES_SQL = f"""
WITH {READ_FASTQ_CTE},
enc AS (SELECT chunk, max({_max_code("qual")} - 33) > 60 AS p64 FROM reads GROUP BY chunk)
SELECT r.chunk, r.rec_no, r.qname, r.mate, r.seq,
  CASE WHEN e.p64 THEN array_to_string(list_transform(string_split(r.qual, ''), lambda ch: chr(ascii(ch) - 31)), '')
       ELSE r.qual END AS qual
FROM reads r JOIN enc e USING (chunk)
WHERE NOT e.p64 OR list_min(list_transform(string_split(r.qual, ''), lambda ch: ascii(ch))) >= 64
"""

READ_CONTIGS_SQL = """
SELECT contig_idx, contig, length FROM contigs WHERE length > 0
"""

READ_FASTA_SQL = """
SELECT t.contig, c.contig_idx, t.tile_start, t.tile_start + length(t.bases) - 1 AS tile_end, upper(t.bases) AS bases
FROM ref_tiles t LEFT JOIN contigs c ON t.contig = c.contig
"""

READ_BED_SQL = INTERVAL_TARGETS_SQL

READ_SAM_SQL = """
WITH fields AS (
  SELECT *, list_transform(
      list_filter(string_split(coalesce(tags, ''), chr(9)), lambda f: instr(f, ':') > 0),
      lambda f: {'key': split_part(f, ':', 1), 'value': substr(f, instr(f, ':') + 1)}) AS kv
  FROM sam_records
)
SELECT chunk, qname, flag, contig, start, mapq, cigar,
  CASE WHEN mate_contig = '=' THEN contig ELSE mate_contig END AS mate_contig,
  mate_start, tlen, seq, qual,
  map_from_entries(list_filter(kv, lambda x, i: list_position(list_transform(kv, lambda y: y.key), x.key) = i))
    AS tags
FROM fields
"""

READ_VCF_SQL = """
WITH fields AS (
  SELECT *, list_transform(
      list_filter(string_split(coalesce(info, ''), ';'), lambda e: e <> ''),
      lambda e: {'key': split_part(e, '=', 1),
                 'value': CASE WHEN instr(e, '=') > 0 THEN substr(e, instr(e, '=') + 1) END}) AS kv
  FROM sample_calls
)
SELECT contig, pos, id, ref, alt, qual, "filter",
  map_from_entries(list_filter(kv, lambda x, i: list_position(list_transform(kv, lambda y: y.key), x.key) = i))
    AS info,
  split_part(sample, ':', 1) AS gt
FROM fields
"""

COMBINE_REGION_CALLS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_rank("contig")} NULLS LAST, contig, pos, ref, alt, id, qual, "filter",
                          info, format, sample)::BIGINT AS line_no,
  contig, pos, ref, alt, qual, "filter"
FROM sample_calls
"""

SORT_VARIANTS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_rank("contig")} NULLS LAST, contig, pos, ref, alt)::BIGINT AS line_no,
  {_rank("contig")} AS rank, contig, pos, ref, alt
FROM sample_calls
"""

MERGE_SHARDS_SQL = """
SELECT 'truth' AS source, contig, pos, ref, alt, qual, "filter" FROM curated_calls
UNION ALL
SELECT 'test', contig, pos, ref, alt, qual, "filter" FROM sample_calls
"""

VARIANT_KEYS_SQL = """
SELECT DISTINCT contig, pos, ref, alt FROM sample_calls WHERE contig LIKE '%chr%'
"""

SHARED_VARIANTS_SQL = f"""
WITH {KEYS_CTE}
SELECT * FROM truth_keys INTERSECT SELECT * FROM test_keys
"""

MISSED_VARIANTS_SQL = f"""
WITH {KEYS_CTE}
SELECT * FROM truth_keys EXCEPT SELECT * FROM test_keys
"""

VCF_CONCORDANCE_SQL = f"""
WITH {KEYS_CTE}
SELECT count(*)::BIGINT AS total,
  (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM test_keys s WHERE s.contig = t.contig AND s.pos = t.pos
                                  AND s.ref = t.ref AND s.alt = t.alt)))::BIGINT AS matches,
  (count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM test_keys s WHERE s.contig = t.contig AND s.pos = t.pos
                                      AND s.ref = t.ref AND s.alt = t.alt)))::BIGINT AS diff
FROM truth_keys t
"""

CONCORDANCE_BY_CONTIG_SQL = f"""
WITH {KEYS_CTE},
scored AS (
  SELECT t.contig, EXISTS (SELECT 1 FROM test_keys s WHERE s.contig = t.contig AND s.pos = t.pos
                           AND s.ref = t.ref AND s.alt = t.alt) AS hit
  FROM truth_keys t
)
SELECT contig, count(*)::BIGINT AS total, (count(*) FILTER (WHERE hit))::BIGINT AS matches,
  (count(*) FILTER (WHERE NOT hit))::BIGINT AS diff
FROM scored GROUP BY contig
"""

KNOWN_SITE_RATE_SQL = """
WITH keys AS (SELECT DISTINCT contig, pos, ref, alt FROM sample_calls WHERE contig LIKE '%chr%'),
known AS (
  SELECT contig, pos, ref, alt FROM known_sites WHERE contig LIKE '%chr%'
  UNION
  SELECT contig, pos, ref, unnest(string_split(alt, ',')) FROM known_sites WHERE contig LIKE '%chr%'
),
scored AS (SELECT k.*, EXISTS (SELECT 1 FROM known n WHERE n.contig = k.contig AND n.pos = k.pos
                                AND n.ref = k.ref AND n.alt = k.alt) AS hit FROM keys k)
SELECT count(*)::BIGINT AS n_keys, (count(*) FILTER (WHERE hit))::BIGINT AS n_known,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE hit))::DOUBLE / count(*) END AS fraction
FROM scored
"""

APPEND_ALIGNMENT_CHUNKS_SQL = f"""
WITH {KEPT_CTE}
SELECT chunk, qname, flag, contig, contig_idx, start, mapq, cigar FROM kept
"""

ANNOTATE_KNOWN_IDS_SQL = """
WITH calls AS (SELECT row_number() OVER () AS n, contig, pos, ref, alt FROM sample_calls),
matches AS (
    SELECT c.n, k.id FROM calls c JOIN known_sites k
    ON k.contig = c.contig AND k.pos = c.pos AND k.ref = c.ref
    AND list_has_any(string_split(k.alt, ','), string_split(c.alt, ','))
),
ids AS (SELECT n, string_agg(DISTINCT id, ';' ORDER BY id) AS known_ids FROM matches GROUP BY n)
SELECT contig, pos, ref, alt, known_ids, ids.n IS NOT NULL AS is_known FROM calls LEFT JOIN ids ON ids.n = calls.n
"""

ORACLE_SQL: dict[str, str] = {
    "count_by_contig": COUNT_BY_CONTIG_SQL,
    "assign_regions": ASSIGN_REGIONS_SQL,
    "region_balance": REGION_BALANCE_SQL,
    "attach_region": ATTACH_REGION_SQL,
    "sort_alignments": SORT_ALIGNMENTS_SQL,
    "load_alignments": LOAD_ALIGNMENTS_SQL,
    "calls_per_region": CALLS_PER_REGION_SQL,
    "region_vcf_export": REGION_VCF_EXPORT_SQL,
    "detect_quality_encoding": DETECT_QUALITY_ENCODING_SQL,
    "normalize_qualities": NORMALIZE_QUALITIES_SQL,
    "record_counts": RECORD_COUNTS_SQL,
    "interval_summary": INTERVAL_SUMMARY_SQL,
    "filter_mapped": FILTER_MAPPED_SQL,
    "with_coordinates": WITH_COORDINATES_SQL,
    "set_read_group": SET_READ_GROUP_SQL,
    "with_contig_rank": WITH_CONTIG_RANK_SQL,
    "filter_calls": FILTER_CALLS_SQL,
    "covered_intervals": COVERED_INTERVALS_SQL,
    "write_bed": WRITE_BED_SQL,
    "write_interval_list": WRITE_INTERVAL_LIST_SQL,
    "intersect_intervals": INTERSECT_INTERVALS_SQL,
    "restrict_to_intervals": RESTRICT_TO_INTERVALS_SQL,
    "on_target_fraction": ON_TARGET_FRACTION_SQL,
    "target_depth": TARGET_DEPTH_SQL,
    "merge_padded_intervals": MERGE_PADDED_INTERVALS_SQL,
    "mask_known_sites": MASK_KNOWN_SITES_SQL,
    "calls_in_targets": CALLS_IN_TARGETS_SQL,
    "annotate_known_ids": ANNOTATE_KNOWN_IDS_SQL,
    "pair_mates": PAIR_MATES_SQL,
    "mark_duplicates": MARK_DUPLICATES_SQL,
    "duplicate_rate_by_chunk": DUPLICATE_RATE_BY_CHUNK_SQL,
    "duplicate_metrics": DUPLICATE_METRICS_SQL,
    "read_fastq": READ_FASTQ_SQL,
    "normalize_fastq_qualities": NORMALIZE_FASTQ_QUALITIES_SQL,
    "read_contigs": READ_CONTIGS_SQL,
    "read_fasta": READ_FASTA_SQL,
    "read_bed": READ_BED_SQL,
    "read_sam": READ_SAM_SQL,
    "read_vcf": READ_VCF_SQL,
    "combine_region_calls": COMBINE_REGION_CALLS_SQL,
    "sort_variants": SORT_VARIANTS_SQL,
    "merge_shards": MERGE_SHARDS_SQL,
    "variant_keys": VARIANT_KEYS_SQL,
    "shared_variants": SHARED_VARIANTS_SQL,
    "missed_variants": MISSED_VARIANTS_SQL,
    "vcf_concordance": VCF_CONCORDANCE_SQL,
    "concordance_by_contig": CONCORDANCE_BY_CONTIG_SQL,
    "known_site_rate": KNOWN_SITE_RATE_SQL,
    "append_alignment_chunks": APPEND_ALIGNMENT_CHUNKS_SQL,
}


def oracle_queries() -> dict[str, str]:
    """Job name to its reference SQL."""
    return dict(ORACLE_SQL)

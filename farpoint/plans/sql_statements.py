"""DuckDB SQL stating what several jobs return, over the tables registered as views by name.

Each constant is an independent, single-machine statement of a job's result, used to check the
Spark jobs on small tables. Neighbour counts are brute-force self-joins here, which is exactly
what the Spark jobs avoid. Names say what each statement computes.
"""

from __future__ import annotations

_LATEST = """
latest AS (
    SELECT point_id, set_id, x, y, observed_at, received_at, source, n_rows
    FROM (
        SELECT *,
            row_number() OVER (
                PARTITION BY point_id
                ORDER BY received_at DESC NULLS LAST, x DESC NULLS LAST, y DESC NULLS LAST,
                         set_id DESC NULLS LAST, observed_at DESC NULLS LAST, source DESC NULLS LAST
            ) AS rn,
            count(*) OVER (PARTITION BY point_id) AS n_rows
        FROM raw_points
    )
    WHERE rn = 1
)"""

_MEANS = """
means AS (
    SELECT set_id,
        count(*) AS n_points,
        count(*) FILTER (WHERE isfinite(x)) AS n_usable_x,
        count(*) FILTER (WHERE isfinite(y)) AS n_usable_y,
        count(*) FILTER (WHERE NOT coalesce(isfinite(x) AND isfinite(y), false)) AS n_imputed,
        avg(x) FILTER (WHERE isfinite(x)) AS mean_x,
        avg(y) FILTER (WHERE isfinite(y)) AS mean_y
    FROM latest
    GROUP BY set_id
)"""

_FILLED = """
filled AS (
    SELECT l.set_id, l.point_id,
        CASE WHEN coalesce(isfinite(l.x) AND isfinite(l.y), false) THEN l.x ELSE m.mean_x END AS x,
        CASE WHEN coalesce(isfinite(l.x) AND isfinite(l.y), false) THEN l.y ELSE m.mean_y END AS y,
        NOT coalesce(isfinite(l.x) AND isfinite(l.y), false) AS was_imputed
    FROM latest l JOIN means m USING (set_id)
    WHERE m.mean_x IS NOT NULL AND m.mean_y IS NOT NULL
)"""

_SCALER = """
scaler AS (
    SELECT set_id, count(*) AS n_points,
        avg(x) AS center_x, stddev_samp(x) AS spread_x,
        avg(y) AS center_y, stddev_samp(y) AS spread_y
    FROM filled
    GROUP BY set_id
)"""

_STANDARD = """
standard AS (
    SELECT f.set_id, f.point_id, f.x, f.y, f.was_imputed,
        CASE WHEN s.spread_x IS NULL OR s.spread_x = 0 THEN 0.0 ELSE (f.x - s.center_x) / s.spread_x END AS sx,
        CASE WHEN s.spread_y IS NULL OR s.spread_y = 0 THEN 0.0 ELSE (f.y - s.center_y) / s.spread_y END AS sy
    FROM filled f JOIN scaler s USING (set_id)
)"""

_PREPARED = ",".join([_LATEST, _MEANS, _FILLED, _SCALER, _STANDARD])

LATEST_POINT_VERSIONS_SQL = f"WITH {_LATEST} SELECT * FROM latest"

LATEST_POINT_VERSIONS_WITHOUT_COUNT_SQL = (
    f"WITH {_LATEST} SELECT point_id, set_id, x, y, observed_at, received_at, source FROM latest"
)

SET_COLUMN_MEANS_SQL = f"""
WITH {_LATEST}, {_MEANS}
SELECT set_id, n_points, n_usable_x, n_usable_y, n_imputed, mean_x, mean_y FROM means
"""

WHOLE_ROW_IMPUTATION_SQL = f"""
WITH {_LATEST}, {_MEANS}, {_FILLED}
SELECT set_id, point_id, x, y, was_imputed FROM filled
"""

SET_SCALERS_SQL = f"""
WITH {_LATEST}, {_MEANS}, {_FILLED}, {_SCALER}
SELECT set_id, n_points, center_x, spread_x, center_y, spread_y FROM scaler
"""

STANDARDIZED_POINTS_SQL = f"WITH {_PREPARED} SELECT * FROM standard"

GRID_CELL_COUNTS_SQL = f"""
WITH {_PREPARED}
SELECT set_id,
    CAST(floor(sx / 0.1::DOUBLE) AS BIGINT) AS cell_x,
    CAST(floor(sy / 0.1::DOUBLE) AS BIGINT) AS cell_y,
    count(*) AS n_points
FROM standard
GROUP BY ALL
"""

_PAIRS = """
pair_counts AS (
    SELECT a.set_id, a.point_id,
        count(b.point_id) FILTER (WHERE (a.sx - b.sx) * (a.sx - b.sx) + (a.sy - b.sy) * (a.sy - b.sy)
                                       <= 0.05::DOUBLE * 0.05::DOUBLE) AS n_005,
        count(b.point_id) FILTER (WHERE (a.sx - b.sx) * (a.sx - b.sx) + (a.sy - b.sy) * (a.sy - b.sy)
                                       <= 0.1::DOUBLE * 0.1::DOUBLE) AS n_01,
        count(b.point_id) FILTER (WHERE (a.sx - b.sx) * (a.sx - b.sx) + (a.sy - b.sy) * (a.sy - b.sy)
                                       <= 0.2::DOUBLE * 0.2::DOUBLE) AS n_02,
        count(b.point_id) FILTER (WHERE (a.sx - b.sx) * (a.sx - b.sx) + (a.sy - b.sy) * (a.sy - b.sy)
                                       <= 0.4::DOUBLE * 0.4::DOUBLE) AS n_04
    FROM standard a
    LEFT JOIN standard b ON a.set_id = b.set_id AND a.point_id <> b.point_id
        AND abs(a.sx - b.sx) <= 0.4 AND abs(a.sy - b.sy) <= 0.4
    GROUP BY a.set_id, a.point_id
)"""

NEIGHBOR_COUNTS_BRUTE_FORCE_SQL = f"""
WITH {_PREPARED}, {_PAIRS}
SELECT set_id, point_id, n_01 AS n_neighbors FROM pair_counts
"""

RADIUS_FLAGS_BRUTE_FORCE_SQL = f"""
WITH {_PREPARED}, {_PAIRS}
SELECT s.set_id, s.point_id, s.x, s.y, s.was_imputed, p.n_01 < 5 AS is_outlier
FROM standard s JOIN pair_counts p USING (set_id, point_id)
"""

RADIUS_SWEEP_BRUTE_FORCE_SQL = f"""
WITH {_PREPARED}, {_PAIRS},
per_set AS (
    SELECT set_id, count(*) AS n_points,
        count(*) FILTER (WHERE n_005 < 5) AS o1, count(*) FILTER (WHERE n_01 < 5) AS o2,
        count(*) FILTER (WHERE n_02 < 5) AS o3, count(*) FILTER (WHERE n_04 < 5) AS o4
    FROM pair_counts GROUP BY set_id
)
SELECT set_id, 0.05::DOUBLE AS radius, n_points, o1 AS n_outliers FROM per_set
UNION ALL SELECT set_id, 0.1::DOUBLE, n_points, o2 FROM per_set
UNION ALL SELECT set_id, 0.2::DOUBLE, n_points, o3 FROM per_set
UNION ALL SELECT set_id, 0.4::DOUBLE, n_points, o4 FROM per_set
"""

SHARED_COORDINATES_SQL = f"""
WITH {_LATEST}
SELECT set_id,
    CASE WHEN x = 0 THEN 0.0 ELSE x END AS x,
    CASE WHEN y = 0 THEN 0.0 ELSE y END AS y,
    count(*) AS n_points
FROM latest
WHERE isfinite(x) AND isfinite(y)
GROUP BY 1, 2, 3
HAVING count(*) >= 2
"""

POINT_LOG_QUALITY_SQL = f"""
WITH {_LATEST},
row_copies AS (
    SELECT point_id, set_id, x, y, observed_at, received_at, batch_id, source, count(*) AS c
    FROM raw_points GROUP BY ALL
),
per_point AS (
    SELECT point_id, set_id, sum(c) AS n_rows, count(*) AS n_distinct,
        count(DISTINCT (CASE WHEN x = 0 THEN 0.0 ELSE x END, CASE WHEN y = 0 THEN 0.0 ELSE y END)) AS n_values
    FROM row_copies GROUP BY point_id, set_id
),
per_set AS (
    SELECT set_id, sum(n_rows)::BIGINT AS n_rows, count(*) AS n_points,
        sum(n_rows - n_distinct)::BIGINT AS n_copies,
        count(*) FILTER (WHERE n_distinct >= 2) AS n_redelivered,
        count(*) FILTER (WHERE n_values >= 2) AS n_corrected
    FROM per_point GROUP BY set_id
),
current_quality AS (
    SELECT set_id,
        count(*) FILTER (WHERE NOT coalesce(isfinite(x) AND isfinite(y), false)) AS n_missing,
        count(*) FILTER (WHERE isnan(x) OR isinf(x) OR isnan(y) OR isinf(y)) AS n_nonfinite,
        count(*) FILTER (WHERE received_at > observed_at + INTERVAL 1 HOUR) AS n_late
    FROM latest GROUP BY set_id
)
SELECT s.set_id, s.n_rows, s.n_points, s.n_copies, s.n_redelivered, s.n_corrected,
    coalesce(c.n_missing, 0) AS n_missing, coalesce(c.n_nonfinite, 0) AS n_nonfinite,
    coalesce(c.n_late, 0) AS n_late,
    s.set_id IN (SELECT set_id FROM point_sets) AS known_set
FROM per_set s LEFT JOIN current_quality c USING (set_id)
"""

HOURLY_LOAD_REPORT_SQL = """
WITH first_batch AS (
    SELECT point_id, min(batch_id) AS batch_id FROM raw_points GROUP BY point_id
),
new_points AS (
    SELECT batch_id, count(*) AS n_new_points FROM first_batch GROUP BY batch_id
)
SELECT r.batch_id, count(*) AS n_rows, count(DISTINCT r.point_id) AS n_points,
    coalesce(any_value(n.n_new_points), 0) AS n_new_points,
    count(*) FILTER (WHERE r.received_at > r.observed_at + INTERVAL 1 HOUR) AS n_late_rows,
    min(r.received_at) AS first_received_at, max(r.received_at) AS last_received_at
FROM raw_points r LEFT JOIN new_points n USING (batch_id)
GROUP BY r.batch_id
"""

UNREGISTERED_SET_POINTS_SQL = f"""
WITH {_LATEST}
SELECT point_id, set_id, x, y, observed_at, received_at
FROM latest
WHERE set_id NOT IN (SELECT set_id FROM point_sets)
"""

POINT_VERSIONS_SQL = """
WITH counting AS (
    SELECT point_id, set_id, x, y, observed_at, received_at FROM raw_points
    QUALIFY row_number() OVER (
        PARTITION BY point_id, received_at
        ORDER BY x DESC NULLS LAST, y DESC NULLS LAST, set_id DESC NULLS LAST, observed_at DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT * FROM counting
    WINDOW arrival AS (PARTITION BY point_id ORDER BY received_at)
    QUALIFY row_number() OVER arrival = 1
        OR set_id IS DISTINCT FROM lag(set_id) OVER arrival
        OR x IS DISTINCT FROM lag(x) OVER arrival
        OR y IS DISTINCT FROM lag(y) OVER arrival
        OR observed_at IS DISTINCT FROM lag(observed_at) OVER arrival
)
SELECT point_id, CAST(row_number() OVER arrival AS INTEGER) AS version, set_id, x, y, observed_at,
    received_at AS valid_from, lead(received_at) OVER arrival AS valid_to
FROM changes
WINDOW arrival AS (PARTITION BY point_id ORDER BY received_at)
"""

RUNNING_SET_STATISTICS_SQL = f"""
WITH {_LATEST}
SELECT set_id, count(*) AS n_points,
    count(*) FILTER (WHERE isfinite(x)) AS n_usable_x,
    avg(x) FILTER (WHERE isfinite(x)) AS mean_x,
    var_samp(x) FILTER (WHERE isfinite(x)) AS var_x,
    count(*) FILTER (WHERE isfinite(y)) AS n_usable_y,
    avg(y) FILTER (WHERE isfinite(y)) AS mean_y,
    var_samp(y) FILTER (WHERE isfinite(y)) AS var_y
FROM latest
GROUP BY set_id
"""

HOURLY_POINT_COUNTS_SQL = f"""
WITH {_LATEST}
SELECT set_id, date_trunc('hour', observed_at) AS window_start, count(*) AS n_points,
    count(*) FILTER (WHERE NOT coalesce(isfinite(x) AND isfinite(y), false)) AS n_missing
FROM latest
WHERE observed_at IS NOT NULL
GROUP BY ALL
"""

# --- uploaded point files ------------------------------------------------------------------

_NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

_LINES = rf"""
distinct_lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_id, line_no) AS rn FROM csv_lines
    ) WHERE rn = 1
),
stripped AS (
    SELECT *,
        CASE WHEN starts_with(no_cr, chr(65279)) THEN no_cr[2:] ELSE no_cr END AS body
    FROM (
        SELECT *,
            CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS no_cr
        FROM distinct_lines
    )
),
split_lines AS (
    SELECT *,
        list_transform(
            string_split(body, ','),
            lambda f: regexp_replace(
                CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND suffix(f, '"') THEN f[2:length(f) - 1] ELSE f END,
                '^[ \t]+|[ \t]+$', '', 'g')
        ) AS parts
    FROM stripped
    WHERE length(body) > 0
),
parsed AS (
    SELECT file_id, set_id, line_no, line,
        CASE WHEN regexp_full_match(parts[1], '{_NUMBER}') THEN TRY_CAST(parts[1] AS DOUBLE) END AS x,
        CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '{_NUMBER}') THEN TRY_CAST(parts[2] AS DOUBLE) END AS y,
        len(parts) <> 2 AS wrong_count,
        list_bool_or(list_transform(parts, lambda f: f <> '' AND NOT regexp_full_match(f, '{_NUMBER}'))) AS has_bad,
        list_bool_or(list_transform(parts, lambda f: f = '')) AS has_empty
    FROM split_lines
)"""

PARSED_POINT_LINES_SQL = f"""
WITH {_LINES}
SELECT file_id, set_id, line_no, x, y, (wrong_count OR has_bad) AS is_corrupt FROM parsed
"""

COMPLETE_POINT_LINES_SQL = f"""
WITH {_LINES}
SELECT file_id, set_id, line_no, x, y FROM parsed
WHERE NOT (wrong_count OR has_bad) AND x IS NOT NULL AND y IS NOT NULL
"""

REJECTED_POINT_LINES_SQL = f"""
WITH {_LINES}
SELECT file_id, set_id, line_no, line,
    CASE WHEN wrong_count THEN 'field_count' WHEN has_bad THEN 'not_a_number' ELSE 'missing_value' END AS reason
FROM parsed
WHERE wrong_count OR has_bad OR has_empty
"""

_FILES = f"""
{_LINES},
contents AS (
    SELECT file_id, min(set_id) AS set_id, min(file_name) AS file_name, min(uploaded_at) AS uploaded_at,
        count(*) AS n_lines,
        string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS content
    FROM distinct_lines GROUP BY file_id
),
reuploads AS (
    SELECT a.file_id, EXISTS (
        SELECT 1 FROM contents b
        WHERE b.content = a.content AND b.file_id <> a.file_id
          AND (b.uploaded_at < a.uploaded_at OR (b.uploaded_at = a.uploaded_at AND b.file_id < a.file_id))
    ) AS is_reupload
    FROM contents a
)"""

UPLOADED_FILE_QUALITY_SQL = f"""
WITH {_FILES},
kinds AS (
    SELECT file_id, count(*) AS nonblank,
        count(*) FILTER (WHERE NOT (wrong_count OR has_bad OR has_empty)) AS n_complete,
        count(*) FILTER (WHERE wrong_count OR has_bad) AS n_corrupt
    FROM parsed GROUP BY file_id
)
SELECT c.file_id, c.set_id, c.file_name, c.n_lines,
    c.n_lines - coalesce(k.nonblank, 0) AS n_blank,
    coalesce(k.n_complete, 0) AS n_complete,
    coalesce(k.nonblank, 0) - coalesce(k.n_complete, 0) - coalesce(k.n_corrupt, 0) AS n_missing,
    coalesce(k.n_corrupt, 0) AS n_corrupt,
    r.is_reupload
FROM contents c JOIN reuploads r USING (file_id) LEFT JOIN kinds k USING (file_id)
"""

LOADED_POINT_FILES_SQL = f"""
WITH {_FILES}
SELECT p.set_id, p.file_id, p.line_no, p.x, p.y
FROM parsed p JOIN reuploads r USING (file_id)
WHERE NOT r.is_reupload AND NOT (p.wrong_count OR p.has_bad) AND p.x IS NOT NULL AND p.y IS NOT NULL
"""

# --- result folders --------------------------------------------------------------------------

_RESULTS = f"""
distinct_results AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, part_file, line_no) AS rn FROM result_lines
    ) WHERE rn = 1
),
result_fields AS (
    SELECT *, string_split(line, ',') AS parts,
        method IN ('kmeans_euclidean', 'kmeans_mahalanobis') AS clustered
    FROM distinct_results
),
checked AS (
    SELECT *,
        CASE
            WHEN len(parts) <> CASE WHEN clustered THEN 4 WHEN method = 'radius' THEN 3 END
                 OR method NOT IN ('kmeans_euclidean', 'kmeans_mahalanobis', 'radius') THEN 'field_count'
            WHEN NOT regexp_full_match(parts[1], '{_NUMBER}') OR NOT regexp_full_match(parts[2], '{_NUMBER}') THEN 'bad_number'
            WHEN clustered AND NOT (
                regexp_full_match(parts[3], '[0-9]+')
                AND (length(ltrim(parts[3], '0')) < 10
                     OR (length(ltrim(parts[3], '0')) = 10 AND ltrim(parts[3], '0') <= '2147483647'))
            ) THEN 'bad_cluster'
            WHEN lower(CASE WHEN clustered THEN parts[4] ELSE parts[3] END) NOT IN ('true', 'false') THEN 'bad_flag'
        END AS reason
    FROM result_fields
),
kept AS (
    SELECT job_id, run_id, set_id, method, units, part_file, line_no,
        CAST(parts[1] AS DOUBLE) AS x, CAST(parts[2] AS DOUBLE) AS y,
        CASE WHEN clustered THEN CAST(parts[3] AS INTEGER) END AS cluster_id,
        lower(CASE WHEN clustered THEN parts[4] ELSE parts[3] END) = 'true' AS is_outlier
    FROM checked WHERE reason IS NULL
)"""

PARSED_RESULT_LINES_SQL = f"WITH {_RESULTS} SELECT * FROM kept"

REJECTED_RESULT_LINES_SQL = f"""
WITH {_RESULTS}
SELECT run_id, part_file, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""

RESULT_FOLDER_SUMMARY_SQL = f"""
WITH {_RESULTS}
SELECT run_id, min(job_id) AS job_id, min(set_id) AS set_id, min(method) AS method, min(units) AS units,
    count(*) AS n_lines,
    count(*) FILTER (WHERE reason IS NULL) AS n_kept,
    count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
    count(*) FILTER (WHERE reason IS NULL AND lower(CASE WHEN clustered THEN parts[4] ELSE parts[3] END) = 'true') AS n_outliers,
    count(*) FILTER (WHERE reason IS NULL AND lower(CASE WHEN clustered THEN parts[4] ELSE parts[3] END) = 'false') AS n_inliers
FROM checked GROUP BY run_id
"""

RESULT_CLUSTER_SIZES_SQL = f"""
WITH {_RESULTS}
SELECT run_id, cluster_id, min(units) AS units, count(*) AS n_points,
    count(*) FILTER (WHERE is_outlier) AS n_outliers,
    min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM kept WHERE method IN ('kmeans_euclidean', 'kmeans_mahalanobis')
GROUP BY run_id, cluster_id
"""

RESULT_METHOD_COMPARISON_SQL = f"""
WITH {_RESULTS}
SELECT job_id, method, min(set_id) AS set_id, count(*) AS n_points, count(*) FILTER (WHERE is_outlier) AS n_outliers
FROM kept WHERE units = 'original'
GROUP BY job_id, method
"""

JOINED_RESULT_FOLDERS_SQL = f"""
WITH {_RESULTS},
folders AS (
    SELECT job_id, set_id, x + 0.0 AS x, y + 0.0 AS y, run_id, method, count(*) AS n, bool_or(is_outlier) AS hit
    FROM kept WHERE units = 'original'
    GROUP BY ALL
)
SELECT job_id, set_id, x, y,
    bool_or(hit) FILTER (WHERE method = 'kmeans_euclidean') AS euclidean_outlier,
    bool_or(hit) FILTER (WHERE method = 'kmeans_mahalanobis') AS mahalanobis_outlier,
    bool_or(hit) FILTER (WHERE method = 'radius') AS radius_outlier,
    max(n) AS n_points
FROM folders
GROUP BY job_id, set_id, x, y
"""

RESULT_THRESHOLD_BRACKETS_SQL = f"""
WITH {_RESULTS},
scaled AS (SELECT * FROM kept WHERE method = 'kmeans_euclidean' AND units = 'scaled'),
centres AS (
    SELECT run_id, cluster_id, count(*) AS n_points, avg(x) AS center_x, avg(y) AS center_y
    FROM scaled GROUP BY run_id, cluster_id
)
SELECT c.run_id, c.cluster_id, c.n_points, c.center_x, c.center_y,
    max(sqrt((s.x - c.center_x) * (s.x - c.center_x) + (s.y - c.center_y) * (s.y - c.center_y)))
        FILTER (WHERE NOT s.is_outlier) AS max_inlier_distance,
    min(sqrt((s.x - c.center_x) * (s.x - c.center_x) + (s.y - c.center_y) * (s.y - c.center_y)))
        FILTER (WHERE s.is_outlier) AS min_outlier_distance
FROM scaled s JOIN centres c USING (run_id, cluster_id)
GROUP BY c.run_id, c.cluster_id, c.n_points, c.center_x, c.center_y
"""

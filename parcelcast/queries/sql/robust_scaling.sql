SELECT
    order_id,
    delayed_time,
    (COLUMNS(* EXCLUDE (order_id, delayed_time)) - median(COLUMNS(* EXCLUDE (order_id, delayed_time))) OVER ())
    / coalesce(nullif(
        quantile_cont(COLUMNS(* EXCLUDE (order_id, delayed_time)), 0.75) OVER ()
        - quantile_cont(COLUMNS(* EXCLUDE (order_id, delayed_time)), 0.25) OVER (),
    0), 1)
FROM feature_matrix

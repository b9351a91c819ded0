-- The feature matrix in long form, nulls included.
SELECT * FROM feature_matrix UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (order_id, delayed_time))))

-- The changes that open a version, each with the first later change that ends it.
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY o_orderkey ORDER BY load_no, change_id) AS step
    FROM (SELECT DISTINCT * FROM orders_changes)
),
openers AS (
    FROM steps AS this
    ANTI JOIN steps AS before
        ON before.o_orderkey = this.o_orderkey AND before.step = this.step - 1
        AND before.op <> 'D' AND before.o_orderstatus IS NOT DISTINCT FROM this.o_orderstatus
    WHERE this.op <> 'D'
)
SELECT
    opener.change_id,
    opener.o_orderkey AS order_key,
    opener.o_orderstatus AS status_code,
    opener.loaded_at AS valid_from,
    arg_min(closer.loaded_at, closer.step) AS valid_to,
    arg_min(closer.op, closer.step) IS NOT DISTINCT FROM 'D' AS is_deleted
FROM openers AS opener
LEFT JOIN steps AS closer
    ON closer.o_orderkey = opener.o_orderkey AND closer.step > opener.step
    AND (closer.op = 'D' OR closer.o_orderstatus IS DISTINCT FROM opener.o_orderstatus)
GROUP BY ALL

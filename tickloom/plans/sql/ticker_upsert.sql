WITH $staged_winners,
latest AS (
    SELECT $tick_columns FROM admitted
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, trade_id
        ORDER BY batch_id DESC, sequence DESC, type DESC, price DESC, open_24h DESC,
            volume_24h DESC, low_24h DESC, high_24h DESC, volume_30d DESC, best_bid DESC,
            best_ask DESC, side DESC, time DESC, last_size DESC
    )
)
SELECT *, 'unchanged' AS action FROM ticks ANTI JOIN latest USING (product_id, trade_id)
UNION ALL
SELECT latest.*,
    CASE WHEN ticks.trade_id IS NULL THEN 'inserted'
         WHEN latest IS DISTINCT FROM ticks THEN 'updated'
         ELSE 'unchanged' END
FROM latest LEFT JOIN ticks USING (product_id, trade_id)

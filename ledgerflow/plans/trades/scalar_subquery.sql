WITH valid AS ({valid_trades})
SELECT r.request_id, r.from_id, v.quantity AS source_quantity
FROM (SELECT DISTINCT request_id, from_id FROM transfer_requests) r
LEFT JOIN valid v ON r.from_id = v.transaction_id

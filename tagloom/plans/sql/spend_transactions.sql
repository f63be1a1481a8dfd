-- One row per transaction of the trailing year and owner of its vehicle.
SELECT t.row_id, o.person_id, t.type, t.plate, t.dealer, t.dept, t.event_date, CAST(t.amount AS BIGINT) AS amount,
       t.model_code, t.payment, t.exterior, t.interior
FROM ({_spend_tx}) t JOIN ({_owners}) o USING (phone_key)

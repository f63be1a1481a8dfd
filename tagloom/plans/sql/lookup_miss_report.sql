-- Fact rows whose model code or dealer site is missing from the reference lists.
SELECT 'car_orders' AS source, 'model' AS lookup, model_code AS missing, count(*) AS rows FROM car_orders
WHERE model_code IS NOT NULL AND model_code NOT IN (SELECT model_code FROM car_models WHERE model_code IS NOT NULL)
GROUP BY model_code
UNION ALL
SELECT 'crm_contacts', 'model', model_code, count(*) FROM crm_contacts
WHERE model_code IS NOT NULL AND model_code NOT IN (SELECT model_code FROM car_models WHERE model_code IS NOT NULL)
GROUP BY model_code
UNION ALL
SELECT 'vehicles', 'model', model_code, count(*) FROM vehicles
WHERE model_code IS NOT NULL AND model_code NOT IN (SELECT model_code FROM car_models WHERE model_code IS NOT NULL)
GROUP BY model_code
UNION ALL
SELECT 'car_orders', 'site', dealer || '/' || dept, count(*) FROM car_orders f
WHERE dealer IS NOT NULL AND dept IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dealer_sites s WHERE s.dealer = f.dealer AND s.dept = f.dept)
GROUP BY dealer, dept
UNION ALL
SELECT 'workshop_lines', 'site', dealer || '/' || dept, count(*) FROM workshop_lines f
WHERE dealer IS NOT NULL AND dept IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dealer_sites s WHERE s.dealer = f.dealer AND s.dept = f.dept)
GROUP BY dealer, dept
UNION ALL
SELECT 'crm_contacts', 'site', dealer || '/' || dept, count(*) FROM crm_contacts f
WHERE dealer IS NOT NULL AND dept IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dealer_sites s WHERE s.dealer = f.dealer AND s.dept = f.dept)
GROUP BY dealer, dept

SELECT r.*, i.business_date, i.quantity, i.cost
FROM valuation_request r
ASOF LEFT JOIN inventory i
  ON i.unit_id = r.unit_id AND i.item_id = r.item_id AND i.business_date < r.count_date

SELECT (DATE '2017-01-01' + to_months(n::INT))::DATE AS month FROM range(20) AS months(n)

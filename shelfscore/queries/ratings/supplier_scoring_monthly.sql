SELECT * FROM supplier_scoring WHERE time_granularity = 'Monthly'

WITH ${cleaned_snapshots}
SELECT item, master_price::DOUBLE AS master_price FROM master_prices WHERE scope = (SELECT max(ingest_datetime) FROM pos_snapshots)

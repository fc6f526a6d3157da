FROM pos_records

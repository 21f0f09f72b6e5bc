SELECT * EXCLUDE is_merged FROM curve_certificates WHERE NOT is_merged

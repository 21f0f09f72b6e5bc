SELECT rank_id, dli_number, rank_name, assigned_date
FROM rank_records this
ANTI JOIN rank_records earlier
    ON earlier.dli_number = this.dli_number AND earlier.step < this.step AND earlier.rank_level <= this.rank_level

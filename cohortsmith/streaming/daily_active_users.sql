-- uses: active_user_marts
SELECT period_start AS date, active_users FROM active_user_marts WHERE grain = 'day'

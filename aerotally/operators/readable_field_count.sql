list_count([day_of_week::TEXT, dep_date::TEXT, carrier, flight_num::TEXT, origin, dest,
            dep_time::TEXT, dep_delay::TEXT, arr_time::TEXT, arr_delay::TEXT])

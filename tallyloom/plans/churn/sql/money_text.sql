-- An amount rounded to two decimals, halves to even, without a zero in the second decimal.
regexp_replace(printf('%.2f', round_even((ARG::VARCHAR::DECIMAL(38, 20) * 100)::DOUBLE, 0) / 100 + 0),
               '0$', '')

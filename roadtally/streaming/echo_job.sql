SELECT unnest(string_split('kafka: ' || coalesce(value_text, 'null'), chr(10))) AS line FROM car_rows

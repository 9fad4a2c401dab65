-- The typed rooms without their bounds.
SELECT * EXCLUDE (startdatetime, enddatetime) FROM type_rooms

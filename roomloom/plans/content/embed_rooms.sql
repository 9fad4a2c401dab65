-- The text and hashed vector of every current room.
-- Reads room_texts as texts.
SELECT propertycode, functionroomid, body, embedding FROM room_texts JOIN text_vectors USING (id)
